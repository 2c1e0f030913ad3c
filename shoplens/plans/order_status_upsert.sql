-- Orders carrying the latest normalised status of the change feed, or their stored status.
WITH e AS (
    SELECT DISTINCT order_id, lower(trim(status)) AS status, updated_at, source
    FROM order_updates
    WHERE status IS NOT NULL
), l AS (
    SELECT order_id, arg_max(status, (updated_at, status)) AS new_status, MAX(updated_at) AS new_at
    FROM e GROUP BY order_id
)
SELECT o.order_id, o.customer_id, o.order_date, COALESCE(l.new_status, o.status) AS status,
       o.shipping_country, l.new_at AS status_updated_at
FROM shop_orders o
LEFT JOIN l ON l.order_id = o.order_id
