-- The five best-selling products by units in each category, ties by smaller product id.
WITH per AS (
    SELECT i.product_id, CAST(SUM(i.quantity) AS BIGINT) AS units_sold, SUM(i.subtotal) AS revenue
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    WHERE o.status = 'completed'
    GROUP BY i.product_id
), r AS (
    SELECT p.category, p.product_id, p.name, per.units_sold, per.revenue,
           ROW_NUMBER() OVER (PARTITION BY p.category ORDER BY per.units_sold DESC NULLS LAST, p.product_id) AS rank
    FROM per JOIN shop_products p ON p.product_id = per.product_id
)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, name, units_sold,
       CAST(revenue AS DECIMAL(18,2)) AS revenue
FROM r
WHERE rank <= 5
