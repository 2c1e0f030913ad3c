-- Buyers, churned buyers and churn rate (half-up in integers) per segment and country as stored.
WITH per AS (
    SELECT c.customer_id, c.segment, c.country, MAX(o.order_date) AS last_order_date
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN shop_customers c ON c.customer_id = o.customer_id
    WHERE o.status = 'completed'
    GROUP BY c.customer_id, c.segment, c.country
), g AS (
    SELECT segment, country, COUNT(*) AS buyers,
           CAST(SUM(CASE WHEN DATE '2024-12-31' - last_order_date > 180 THEN 1 ELSE 0 END) AS BIGINT) AS churned_buyers
    FROM per
    GROUP BY segment, country
)
SELECT segment, country, buyers, churned_buyers,
       CAST(CAST((2 * CAST(churned_buyers AS HUGEINT) * 1000 + buyers) // (2 * NULLIF(buyers, 0)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS churn_rate_pct
FROM g
