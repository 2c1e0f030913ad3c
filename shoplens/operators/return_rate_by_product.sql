-- Per product: delivered and returned orders (each order once per product) and the return rate.
WITH pairs AS (
    SELECT DISTINCT i.product_id, i.order_id, o.status
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    WHERE o.status IN ('completed', 'returned') AND i.product_id IS NOT NULL
), g AS (
    SELECT product_id, COUNT(*) AS sold_orders,
           COUNT(*) FILTER (WHERE status = 'returned') AS returned_orders
    FROM pairs
    GROUP BY product_id
)
SELECT product_id, sold_orders, returned_orders,
       CAST(CAST((2 * CAST(returned_orders AS HUGEINT) * 1000 + sold_orders) // (2 * sold_orders) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS return_rate_pct
FROM g
