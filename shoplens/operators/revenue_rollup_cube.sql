-- Completed revenue and orders for every grouping set of country, segment and category.
SELECT c.country, c.segment, p.category,
       CAST(GROUPING(c.country, c.segment, p.category) AS INTEGER) AS rolled_up,
       CAST(SUM(i.subtotal) AS DECIMAL(18,2)) AS revenue,
       COUNT(DISTINCT o.order_id) AS orders
FROM shop_order_items i
JOIN shop_orders o ON o.order_id = i.order_id
JOIN shop_customers c ON c.customer_id = o.customer_id
JOIN shop_products p ON p.product_id = i.product_id
WHERE o.status = 'completed'
GROUP BY CUBE (c.country, c.segment, p.category)
