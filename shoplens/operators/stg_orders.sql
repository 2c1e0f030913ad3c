-- Every order with lower-cased status, its line count and its half-up rounded total.
WITH l AS (
    SELECT order_id, COUNT(*) AS n, SUM(subtotal) AS total
    FROM shop_order_items
    GROUP BY order_id
)
SELECT o.order_id, o.customer_id, o.order_date, lower(o.status) AS status, o.shipping_country,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS item_count,
       CAST(l.total AS DECIMAL(18,2)) AS order_total
FROM shop_orders o
LEFT JOIN l ON l.order_id = o.order_id
