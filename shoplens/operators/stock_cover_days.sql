-- Stock against the units sold on completed orders from 2024-10-03 to 2024-12-31.
WITH s AS (
    SELECT i.product_id, SUM(i.quantity) AS units
    FROM shop_order_items i JOIN shop_orders o ON o.order_id = i.order_id
    WHERE o.status = 'completed' AND o.order_date > DATE '2024-12-31' - 90 AND o.order_date <= DATE '2024-12-31'
    GROUP BY 1
)
SELECT p.product_id, p.name, p.category, p.stock, CAST(COALESCE(s.units, 0) AS BIGINT) AS units_sold,
       CASE WHEN s.units > 0 AND p.stock IS NOT NULL
            THEN CAST(greatest(p.stock, 0) AS DOUBLE) * 90 / CAST(s.units AS DOUBLE) END AS days_of_cover
FROM shop_products p LEFT JOIN s ON s.product_id = p.product_id
