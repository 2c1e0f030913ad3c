-- Straight-line forecast of next month's revenue from the monthly revenue mart.
WITH l AS (
    SELECT order_id, SUM(subtotal) AS total FROM shop_order_items GROUP BY order_id
), staged AS (
    SELECT strftime(o.order_date, '%Y-%m') AS month, CAST(l.total AS DECIMAL(18,2)) AS order_total
    FROM shop_orders o LEFT JOIN l ON l.order_id = o.order_id
    WHERE lower(o.status) = 'completed'
), mart AS (
    SELECT month, CAST(SUM(order_total) AS DECIMAL(18,2)) AS revenue FROM staged GROUP BY month
), p AS (
    SELECT month, CAST(revenue AS DOUBLE) AS y,
           CAST(ROW_NUMBER() OVER (ORDER BY month) - 1 AS DOUBLE) AS t
    FROM mart WHERE month IS NOT NULL AND revenue IS NOT NULL
), s AS (
    SELECT COUNT(*) AS n, MAX(month) AS last_month, MAX(t) AS tmax, AVG(t) AS tbar, AVG(y) AS ybar,
           CASE WHEN COUNT(*) >= 2 THEN regr_slope(y, t) ELSE 0.0 END AS b
    FROM p
)
SELECT strftime(CAST(last_month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS forecast_month,
       ybar - b * tbar + b * (tmax + 1) AS forecast_revenue,
       b AS slope_per_month,
       CAST(n AS BIGINT) AS months_used
FROM s
WHERE n > 0
