-- Rows, nulls and exact distinct non-null values per column of the five shop tables.
SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE customer_id IS NULL) AS nulls, COUNT(DISTINCT customer_id) AS distinct_values FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'name' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE name IS NULL) AS nulls, COUNT(DISTINCT name) AS distinct_values FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'email' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE email IS NULL) AS nulls, COUNT(DISTINCT email) AS distinct_values FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'country' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE country IS NULL) AS nulls, COUNT(DISTINCT country) AS distinct_values FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'segment' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE segment IS NULL) AS nulls, COUNT(DISTINCT segment) AS distinct_values FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'signup_date' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE signup_date IS NULL) AS nulls, COUNT(DISTINCT signup_date) AS distinct_values FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'age' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE age IS NULL) AS nulls, COUNT(DISTINCT age) AS distinct_values FROM shop_customers
UNION ALL
SELECT 'shop_products' AS table_name, 'product_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE product_id IS NULL) AS nulls, COUNT(DISTINCT product_id) AS distinct_values FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'name' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE name IS NULL) AS nulls, COUNT(DISTINCT name) AS distinct_values FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'category' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE category IS NULL) AS nulls, COUNT(DISTINCT category) AS distinct_values FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'price' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE price IS NULL) AS nulls, COUNT(DISTINCT price) AS distinct_values FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'cost' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE cost IS NULL) AS nulls, COUNT(DISTINCT cost) AS distinct_values FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'stock' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE stock IS NULL) AS nulls, COUNT(DISTINCT stock) AS distinct_values FROM shop_products
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE order_id IS NULL) AS nulls, COUNT(DISTINCT order_id) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE customer_id IS NULL) AS nulls, COUNT(DISTINCT customer_id) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_date' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE order_date IS NULL) AS nulls, COUNT(DISTINCT order_date) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'status' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE status IS NULL) AS nulls, COUNT(DISTINCT status) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'shipping_country' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE shipping_country IS NULL) AS nulls, COUNT(DISTINCT shipping_country) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'shop_order_items' AS table_name, 'item_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE item_id IS NULL) AS nulls, COUNT(DISTINCT item_id) AS distinct_values FROM shop_order_items
UNION ALL
SELECT 'shop_order_items' AS table_name, 'order_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE order_id IS NULL) AS nulls, COUNT(DISTINCT order_id) AS distinct_values FROM shop_order_items
UNION ALL
SELECT 'shop_order_items' AS table_name, 'product_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE product_id IS NULL) AS nulls, COUNT(DISTINCT product_id) AS distinct_values FROM shop_order_items
UNION ALL
SELECT 'shop_order_items' AS table_name, 'quantity' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE quantity IS NULL) AS nulls, COUNT(DISTINCT quantity) AS distinct_values FROM shop_order_items
UNION ALL
SELECT 'shop_order_items' AS table_name, 'unit_price' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE unit_price IS NULL) AS nulls, COUNT(DISTINCT unit_price) AS distinct_values FROM shop_order_items
UNION ALL
SELECT 'shop_order_items' AS table_name, 'subtotal' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE subtotal IS NULL) AS nulls, COUNT(DISTINCT subtotal) AS distinct_values FROM shop_order_items
UNION ALL
SELECT 'order_updates' AS table_name, 'order_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE order_id IS NULL) AS nulls, COUNT(DISTINCT order_id) AS distinct_values FROM order_updates
UNION ALL
SELECT 'order_updates' AS table_name, 'status' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE status IS NULL) AS nulls, COUNT(DISTINCT status) AS distinct_values FROM order_updates
UNION ALL
SELECT 'order_updates' AS table_name, 'updated_at' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE updated_at IS NULL) AS nulls, COUNT(DISTINCT updated_at) AS distinct_values FROM order_updates
UNION ALL
SELECT 'order_updates' AS table_name, 'source' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE source IS NULL) AS nulls, COUNT(DISTINCT source) AS distinct_values FROM order_updates
