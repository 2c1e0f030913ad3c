-- Latest normalised status per order from the change feed; ties at an instant go to the last status.
WITH e AS (
    SELECT DISTINCT order_id, lower(trim(status)) AS status, updated_at, source
    FROM order_updates
    WHERE status IS NOT NULL
)
SELECT order_id,
       arg_max(status, (updated_at, status)) AS status,
       MAX(updated_at) AS updated_at,
       COUNT(*) AS events
FROM e
GROUP BY order_id
