-- Kaplan-Meier curve of the days until the next purchase day, unfinished waits included.
WITH d AS (
    SELECT DISTINCT c.customer_id, c.segment, o.order_date
    FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
    WHERE o.status = 'completed' AND o.order_date <= DATE '2024-12-31'
      AND EXISTS (SELECT 1 FROM shop_order_items i WHERE i.order_id = o.order_id)
), w AS (
    SELECT segment, order_date, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next FROM d
), l AS (
    SELECT segment, CAST(COALESCE(next, DATE '2024-12-31') - order_date AS INTEGER) AS days, next IS NOT NULL AS ended FROM w
), r AS (
    SELECT x.segment, x.days, x.bought,
           (SELECT COUNT(*) FROM l WHERE l.segment IS NOT DISTINCT FROM x.segment AND l.days >= x.days) AS waiting
    FROM (SELECT segment, days, COUNT(*) AS bought FROM l WHERE ended GROUP BY 1, 2) x
)
SELECT segment, days, waiting, bought,
       product(1 - bought / CAST(waiting AS DOUBLE)) OVER (PARTITION BY segment ORDER BY days) AS still_waiting
FROM r
