-- Per repeat buyer: distinct purchase days and the mean, shortest and longest gap between them.
WITH d AS (
    SELECT DISTINCT o.customer_id, o.order_date
    FROM shop_orders o
    WHERE o.status = 'completed' AND o.customer_id IS NOT NULL AND o.order_date IS NOT NULL
      AND EXISTS (SELECT 1 FROM shop_order_items i WHERE i.order_id = o.order_id)
), g AS (
    SELECT customer_id, order_date,
           order_date - LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM d
)
SELECT customer_id, COUNT(*) AS purchase_days,
       CAST(MAX(order_date) - MIN(order_date) AS DOUBLE) / CAST(COUNT(*) - 1 AS DOUBLE) AS mean_gap_days,
       CAST(MIN(gap) AS INTEGER) AS min_gap_days,
       CAST(MAX(gap) AS INTEGER) AS max_gap_days
FROM g
GROUP BY customer_id
HAVING COUNT(*) >= 2
