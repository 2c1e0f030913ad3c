-- Completed orders and revenue per customer home country as stored.
SELECT c.country,
       COUNT(DISTINCT o.order_id) AS total_orders,
       CAST(SUM(i.subtotal) AS DECIMAL(18,2)) AS total_revenue
FROM shop_order_items i
JOIN shop_orders o ON o.order_id = i.order_id
JOIN shop_customers c ON c.customer_id = o.customer_id
WHERE o.status = 'completed'
GROUP BY c.country
ORDER BY total_revenue DESC NULLS FIRST
