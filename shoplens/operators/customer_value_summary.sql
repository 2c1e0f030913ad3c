-- Per customer: completed spend, orders with lines, tenure, active months and spend per active month.
WITH l AS (
    SELECT o.customer_id, o.order_id, o.order_date, i.subtotal
    FROM shop_orders o
    JOIN shop_order_items i ON i.order_id = o.order_id
    WHERE o.status = 'completed'
), per AS (
    SELECT customer_id, COUNT(DISTINCT order_id) AS orders,
           CAST(COALESCE(SUM(subtotal), 0) AS DECIMAL(18,2)) AS spent,
           COUNT(DISTINCT strftime(order_date, '%Y-%m')) AS months
    FROM l
    GROUP BY customer_id
), j AS (
    SELECT c.customer_id, c.signup_date,
           COALESCE(per.orders, 0) AS total_orders,
           COALESCE(per.spent, CAST(0 AS DECIMAL(18,2))) AS total_spent,
           COALESCE(per.months, 0) AS active_months,
           CAST(COALESCE(per.spent, 0) * 100 AS HUGEINT) AS cents
    FROM shop_customers c
    LEFT JOIN per ON per.customer_id = c.customer_id
)
SELECT customer_id, CAST(total_orders AS BIGINT) AS total_orders, total_spent,
       CAST(DATE '2024-12-31' - signup_date AS INTEGER) AS tenure_days,
       CAST(active_months AS BIGINT) AS active_months,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + active_months) // (2 * NULLIF(active_months, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS spend_per_active_month
FROM j
