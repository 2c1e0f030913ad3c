-- Daily completed revenue with each item id counted once.
WITH l AS (
    SELECT i.item_id, any_value(o.order_date) AS order_date, any_value(i.subtotal) AS subtotal
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    WHERE o.status = 'completed' AND o.order_date IS NOT NULL
    GROUP BY i.item_id
)
SELECT order_date, COUNT(*) AS lines, CAST(SUM(subtotal) AS DECIMAL(18,2)) AS revenue
FROM l
GROUP BY order_date
