-- Completed orders with lines by number of lines, with each size's share half-up to 1 place.
WITH per AS (
    SELECT o.order_id, COUNT(*) AS lines
    FROM shop_orders o
    JOIN shop_order_items i ON i.order_id = o.order_id
    WHERE o.status = 'completed'
    GROUP BY o.order_id
), g AS (
    SELECT lines, COUNT(*) AS orders FROM per GROUP BY lines
), t AS (SELECT SUM(orders) AS total FROM g)
SELECT lines, orders,
       CAST(CAST((2 * CAST(orders AS HUGEINT) * 1000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS share_pct
FROM g, t
ORDER BY lines
