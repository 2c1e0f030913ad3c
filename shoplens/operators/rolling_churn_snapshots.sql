-- Churn at each month end of 2023-2024: buyers to date and those silent more than 180 days.
WITH d AS (
    SELECT DISTINCT o.customer_id, o.order_date
    FROM shop_orders o
    WHERE o.status = 'completed' AND o.customer_id IS NOT NULL AND o.order_date IS NOT NULL
      AND EXISTS (SELECT 1 FROM shop_order_items i WHERE i.order_id = o.order_id)
), s AS (
    SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS snapshot_date
    FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)
), latest AS (
    SELECT s.snapshot_date, d.customer_id, MAX(d.order_date) AS last_date
    FROM s JOIN d ON d.order_date <= s.snapshot_date
    GROUP BY 1, 2
), g AS (
    SELECT s.snapshot_date, COUNT(latest.customer_id) AS buyers,
           COUNT(*) FILTER (WHERE s.snapshot_date - latest.last_date > 180) AS churned_buyers
    FROM s LEFT JOIN latest ON latest.snapshot_date = s.snapshot_date
    GROUP BY 1
)
SELECT snapshot_date, buyers, churned_buyers,
       CAST(CAST((2 * CAST(churned_buyers AS HUGEINT) * 1000 + buyers) // (2 * NULLIF(buyers, 0)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS churn_rate_pct
FROM g
ORDER BY 1
