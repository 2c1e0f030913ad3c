-- Profile over all statuses: line revenue, true mean order value (half-up in integers), date range.
WITH per AS (
    SELECT order_id, SUM(subtotal) AS total FROM shop_order_items GROUP BY order_id
), a AS (
    SELECT CAST(SUM(total) AS DECIMAL(18,2)) AS total_revenue,
           CAST(SUM(COALESCE(total, 0)) * 100 AS HUGEINT) AS cents,
           COUNT(*) AS orders
    FROM per
), d AS (
    SELECT MIN(order_date) AS min_order_date, MAX(order_date) AS max_order_date FROM shop_orders
)
SELECT total_revenue,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + orders) // (2 * NULLIF(orders, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_order_value,
       min_order_date, max_order_date
FROM a, d
