-- Class balance of the churn label over all buyers.
WITH per AS (
    SELECT c.customer_id, MAX(o.order_date) AS last_order_date
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN shop_customers c ON c.customer_id = o.customer_id
    WHERE o.status = 'completed'
    GROUP BY c.customer_id
), lab AS (
    SELECT CAST(CASE WHEN DATE '2024-12-31' - last_order_date > 180 THEN 1 ELSE 0 END AS INTEGER) AS churned
    FROM per
)
SELECT churned, COUNT(*) AS customers,
       CAST(COUNT(*) AS DOUBLE) / CAST(SUM(COUNT(*)) OVER () AS DOUBLE) AS share
FROM lab
GROUP BY churned
ORDER BY churned
