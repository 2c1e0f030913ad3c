-- Revenue per month under the stored status and under the latest reported one.
WITH l AS (
    SELECT order_id, arg_max(lower(trim(status)), (updated_at, lower(trim(status)))) AS status
    FROM order_updates WHERE status IS NOT NULL GROUP BY 1
), v AS (SELECT order_id, SUM(subtotal) AS value FROM shop_order_items GROUP BY 1),
o AS (
    SELECT strftime(o.order_date, '%Y-%m') AS month, COALESCE(v.value, 0) AS value,
           COALESCE(lower(o.status) = 'completed', FALSE) AS booked,
           COALESCE(lower(COALESCE(l.status, o.status)) = 'completed', FALSE) AS restated
    FROM shop_orders o LEFT JOIN l ON l.order_id = o.order_id LEFT JOIN v ON v.order_id = o.order_id
)
SELECT month, CAST(SUM(CASE WHEN booked THEN value ELSE 0 END) AS DECIMAL(18,2)) AS booked_revenue,
       CAST(SUM(CASE WHEN restated THEN value ELSE 0 END) AS DECIMAL(18,2)) AS restated_revenue,
       CAST(SUM(CASE WHEN restated THEN value ELSE 0 END) - SUM(CASE WHEN booked THEN value ELSE 0 END)
            AS DECIMAL(18,2)) AS revenue_change,
       COUNT(*) FILTER (booked AND NOT restated) AS orders_lost,
       COUNT(*) FILTER (restated AND NOT booked) AS orders_gained
FROM o WHERE booked OR restated GROUP BY 1
