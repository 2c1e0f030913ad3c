-- Distinct status-change events and orders per UTC day and trimmed, lower-cased status.
WITH e AS (
    SELECT DISTINCT order_id, lower(trim(status)) AS status, updated_at, source
    FROM order_updates
    WHERE status IS NOT NULL
)
SELECT CAST(timezone('UTC', updated_at) AS DATE) AS event_day, status,
       COUNT(*) AS events, COUNT(DISTINCT order_id) AS orders
FROM e
GROUP BY 1, 2
