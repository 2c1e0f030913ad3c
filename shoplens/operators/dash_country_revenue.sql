-- Completed revenue and orders per customer home country as stored.
SELECT c.country,
       CAST(SUM(i.subtotal) AS DECIMAL(18,2)) AS revenue,
       COUNT(DISTINCT o.order_id) AS orders
FROM shop_order_items i
JOIN shop_orders o ON o.order_id = i.order_id
JOIN shop_customers c ON c.customer_id = o.customer_id
WHERE o.status = 'completed'
GROUP BY c.country
ORDER BY revenue DESC NULLS FIRST
