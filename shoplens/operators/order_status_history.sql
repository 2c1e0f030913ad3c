-- Periods of unchanged status per order; at one instant the status last in the alphabet counts.
WITH e AS (
    SELECT order_id, updated_at AS valid_from, MAX(lower(trim(status))) AS status
    FROM order_updates WHERE status IS NOT NULL GROUP BY 1, 2
), c AS (
    SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY valid_from) AS before FROM e
)
SELECT order_id, status, valid_from, lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to
FROM c WHERE before IS DISTINCT FROM status
