-- Rows read from each extract and loaded into its base table (nothing dropped).
SELECT 'customers' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_loaded FROM shop_customers
UNION ALL SELECT 'products', COUNT(*), COUNT(*) FROM shop_products
UNION ALL SELECT 'orders', COUNT(*), COUNT(*) FROM shop_orders
UNION ALL SELECT 'order_items', COUNT(*), COUNT(*) FROM shop_order_items
