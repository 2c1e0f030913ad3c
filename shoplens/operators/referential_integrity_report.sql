-- Null and dangling references for the four id links between the shop tables.
SELECT 'orders.customer_id' AS link, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_refs,
       COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)) AS dangling,
       COUNT(DISTINCT customer_id) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)) AS distinct_dangling
FROM shop_orders
UNION ALL
SELECT 'order_items.order_id', COUNT(*),
       COUNT(*) FILTER (WHERE order_id IS NULL),
       COUNT(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)),
       COUNT(DISTINCT order_id) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))
FROM shop_order_items
UNION ALL
SELECT 'order_items.product_id', COUNT(*),
       COUNT(*) FILTER (WHERE product_id IS NULL),
       COUNT(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)),
       COUNT(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL))
FROM shop_order_items
UNION ALL
SELECT 'order_updates.order_id', COUNT(*),
       COUNT(*) FILTER (WHERE order_id IS NULL),
       COUNT(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)),
       COUNT(DISTINCT order_id) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))
FROM order_updates
