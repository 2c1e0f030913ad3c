-- Every return of a buyer after more than 180 days without a completed order.
WITH d AS (
    SELECT DISTINCT o.customer_id, o.order_date
    FROM shop_orders o
    WHERE o.status = 'completed' AND o.customer_id IS NOT NULL AND o.order_date IS NOT NULL
      AND EXISTS (SELECT 1 FROM shop_order_items i WHERE i.order_id = o.order_id)
), g AS (
    SELECT customer_id, order_date AS returned_on,
           LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap_start
    FROM d
)
SELECT customer_id, gap_start, returned_on, CAST(returned_on - gap_start AS INTEGER) AS gap_days
FROM g
WHERE returned_on - gap_start > 180
