-- Month and revenue of the monthly revenue mart (case-folded completed status, orders without lines kept).
WITH l AS (
    SELECT order_id, SUM(subtotal) AS total FROM shop_order_items GROUP BY order_id
), staged AS (
    SELECT strftime(o.order_date, '%Y-%m') AS month, CAST(l.total AS DECIMAL(18,2)) AS order_total
    FROM shop_orders o LEFT JOIN l ON l.order_id = o.order_id
    WHERE lower(o.status) = 'completed'
)
SELECT month, CAST(SUM(order_total) AS DECIMAL(18,2)) AS revenue
FROM staged
GROUP BY month
ORDER BY month ASC NULLS LAST
