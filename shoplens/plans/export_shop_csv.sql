-- Rows written per exported shop table.
SELECT 'shop_customers' AS table_name, COUNT(*) AS rows_written FROM shop_customers
UNION ALL SELECT 'shop_products', COUNT(*) FROM shop_products
UNION ALL SELECT 'shop_orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'shop_order_items', COUNT(*) FROM shop_order_items
