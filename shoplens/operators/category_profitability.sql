-- Catalog-price revenue, profit and margin per category over completed lines with a quantity.
WITH l AS (
    SELECT p.category, i.quantity, p.price, p.cost
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN shop_products p ON p.product_id = i.product_id
    WHERE o.status = 'completed' AND i.quantity IS NOT NULL
), g AS (
    SELECT category,
           CAST(SUM(quantity) AS BIGINT) AS units_sold,
           SUM(quantity * price) AS list_revenue,
           SUM(CASE WHEN cost IS NOT NULL THEN quantity * (price - cost) END) AS total_profit,
           CAST(SUM(CASE WHEN cost IS NOT NULL THEN quantity * (price - cost) END) * 100 AS HUGEINT) AS pc,
           CAST(SUM(CASE WHEN cost IS NOT NULL THEN quantity * price END) * 100 AS HUGEINT) AS rc
    FROM l
    GROUP BY category
)
SELECT category, units_sold,
       CAST(list_revenue AS DECIMAL(18,2)) AS list_revenue,
       CAST(total_profit AS DECIMAL(18,2)) AS total_profit,
       CAST(CAST(sign(pc) * sign(rc) * ((2 * abs(pc * 1000) + abs(rc)) // (2 * NULLIF(abs(rc), 0))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS margin_pct
FROM g
