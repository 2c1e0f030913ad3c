-- Completed revenue and buyer count per customer segment as stored.
SELECT c.segment,
       CAST(SUM(i.subtotal) AS DECIMAL(18,2)) AS revenue,
       COUNT(DISTINCT c.customer_id) AS customers
FROM shop_order_items i
JOIN shop_orders o ON o.order_id = i.order_id
JOIN shop_customers c ON c.customer_id = o.customer_id
WHERE o.status = 'completed'
GROUP BY c.segment
ORDER BY revenue DESC NULLS FIRST
