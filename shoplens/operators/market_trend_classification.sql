-- Least-squares slope of monthly completed revenue per home country, and the market label.
WITH g AS (
    SELECT c.country, strftime(o.order_date, '%Y-%m') AS month, SUM(i.subtotal) AS revenue
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN shop_customers c ON c.customer_id = o.customer_id
    WHERE o.status = 'completed' AND o.order_date IS NOT NULL
    GROUP BY 1, 2
), p AS (
    SELECT country, month, CAST(CAST(revenue AS DECIMAL(18,2)) AS DOUBLE) AS y,
           CAST(date_diff('month', DATE '2023-01-01', CAST(month || '-01' AS DATE)) AS DOUBLE) AS t
    FROM g WHERE revenue IS NOT NULL
), s AS (
    SELECT country, COUNT(*) AS months, MIN(month) AS first_month, MAX(month) AS last_month,
           CASE WHEN COUNT(*) >= 2 THEN regr_slope(y, t) END AS slope_per_month
    FROM p GROUP BY country
)
SELECT country, months, first_month, last_month, slope_per_month,
       CASE WHEN slope_per_month > 0 THEN 'growing' WHEN slope_per_month < 0 THEN 'declining' ELSE 'flat' END AS trend
FROM s
