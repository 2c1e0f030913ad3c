-- Orders per stored status and latest normalised feed status, and whether the two agree.
WITH e AS (
    SELECT DISTINCT order_id, lower(trim(status)) AS status, updated_at, source
    FROM order_updates
    WHERE status IS NOT NULL
), l AS (
    SELECT order_id, arg_max(status, (updated_at, status)) AS feed_status
    FROM e GROUP BY order_id
)
SELECT o.status AS stored_status, l.feed_status, COUNT(*) AS orders,
       COALESCE(lower(trim(o.status)) = l.feed_status, false) AS agrees
FROM shop_orders o
JOIN l ON l.order_id = o.order_id
GROUP BY o.status, l.feed_status
