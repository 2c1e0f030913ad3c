-- Per segment: days from signup to the first completed order with lines.
WITH f AS (
    SELECT o.customer_id, MIN(o.order_date) AS first_order
    FROM shop_orders o
    WHERE o.status = 'completed' AND o.order_date IS NOT NULL AND o.customer_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM shop_order_items i WHERE i.order_id = o.order_id)
    GROUP BY o.customer_id
), j AS (
    SELECT c.segment, CAST(f.first_order - c.signup_date AS INTEGER) AS lag_days
    FROM shop_customers c JOIN f ON f.customer_id = c.customer_id
    WHERE c.signup_date IS NOT NULL
)
SELECT segment, COUNT(*) AS buyers, AVG(CAST(lag_days AS DOUBLE)) AS mean_lag_days,
       COUNT(*) FILTER (WHERE lag_days < 0) AS before_signup,
       CAST(MAX(lag_days) AS INTEGER) AS max_lag_days
FROM j
GROUP BY segment
