-- For every month end, each order dated until then with its latest event before the end of that day.
WITH m AS (
    SELECT CAST(last_day(d) AS DATE) AS month_end, CAST(last_day(d) + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS ends
    FROM (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS d)
), e AS (
    SELECT order_id, CAST(updated_at AS TIMESTAMPTZ) AS ts, lower(trim(status)) AS status
    FROM order_updates WHERE status IS NOT NULL
), v AS (SELECT order_id, SUM(subtotal) AS value FROM shop_order_items GROUP BY 1),
known AS (SELECT DISTINCT order_id FROM e),
then_latest AS (
    SELECT month_end, order_id, arg_max(status, (ts, status)) AS status
    FROM m JOIN e ON e.ts < m.ends GROUP BY 1, 2
)
SELECT m.month_end,
       CASE WHEN k.order_id IS NULL THEN lower(trim(o.status)) ELSE l.status END AS status,
       COUNT(*) AS orders, CAST(SUM(COALESCE(v.value, 0)) AS DECIMAL(18,2)) AS value
FROM m
JOIN shop_orders o ON o.order_date <= m.month_end
LEFT JOIN known k ON k.order_id = o.order_id
LEFT JOIN then_latest l ON l.order_id = o.order_id AND l.month_end = m.month_end
LEFT JOIN v ON v.order_id = o.order_id
GROUP BY 1, 2
