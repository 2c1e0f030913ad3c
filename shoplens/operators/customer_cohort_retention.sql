-- Buyers of each first-purchase month with a completed order N calendar months later.
WITH m AS (
    SELECT DISTINCT o.customer_id, date_trunc('month', o.order_date) AS m
    FROM shop_orders o
    WHERE o.status = 'completed' AND o.customer_id IS NOT NULL AND o.order_date IS NOT NULL
      AND EXISTS (SELECT 1 FROM shop_order_items i WHERE i.order_id = o.order_id)
), f AS (
    SELECT customer_id, MIN(m) AS cohort FROM m GROUP BY customer_id
), s AS (
    SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY cohort
), a AS (
    SELECT f.cohort, CAST(date_diff('month', f.cohort, m.m) AS INTEGER) AS months_since,
           COUNT(*) AS active_customers
    FROM m JOIN f ON f.customer_id = m.customer_id
    GROUP BY 1, 2
)
SELECT strftime(a.cohort, '%Y-%m') AS cohort_month, a.months_since, s.cohort_size, a.active_customers,
       CAST(CAST((2 * CAST(a.active_customers AS HUGEINT) * 1000 + s.cohort_size) // (2 * s.cohort_size) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS retention_pct
FROM a JOIN s ON s.cohort = a.cohort
ORDER BY 1, 2
