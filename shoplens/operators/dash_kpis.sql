-- Headline cards: mart sums, busiest month's buyers and the true-label churn rate of all buyers.
WITH l AS (
    SELECT order_id, SUM(subtotal) AS total FROM shop_order_items GROUP BY order_id
), staged AS (
    SELECT o.order_id, o.customer_id, strftime(o.order_date, '%Y-%m') AS month,
           CAST(l.total AS DECIMAL(18,2)) AS order_total
    FROM shop_orders o LEFT JOIN l ON l.order_id = o.order_id
    WHERE lower(o.status) = 'completed'
), mart AS (
    SELECT month, COUNT(DISTINCT order_id) AS total_orders,
           COUNT(DISTINCT customer_id) AS unique_customers,
           CAST(SUM(order_total) AS DECIMAL(18,2)) AS revenue
    FROM staged GROUP BY month
), buyers AS (
    SELECT c.customer_id, MAX(o.order_date) AS last_order_date
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN shop_customers c ON c.customer_id = o.customer_id
    WHERE o.status = 'completed'
    GROUP BY c.customer_id
), rate AS (
    SELECT CASE WHEN COUNT(*) > 0 THEN
             CAST(SUM(CASE WHEN DATE '2024-12-31' - last_order_date > 180 THEN 1 ELSE 0 END) AS DOUBLE) * 100 / CAST(COUNT(*) AS DOUBLE)
           END AS churn_rate
    FROM buyers
)
SELECT CAST(SUM(revenue) AS DECIMAL(18,2)) AS total_revenue,
       CAST(SUM(total_orders) AS BIGINT) AS total_orders,
       CAST(MAX(unique_customers) AS BIGINT) AS total_customers,
       (SELECT churn_rate FROM rate) AS churn_rate
FROM mart
