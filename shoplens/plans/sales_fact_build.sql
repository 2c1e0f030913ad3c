-- Every distinct order line with the attributes of its order, customer and product.
SELECT i.item_id, i.order_id, o.customer_id, i.product_id, o.order_date, strftime(o.order_date, '%Y-%m') AS order_month,
       lower(o.status) AS status, o.shipping_country, c.country AS customer_country, c.segment, p.category,
       i.quantity, i.unit_price, p.price AS list_price, p.cost AS unit_cost, i.subtotal
FROM (SELECT DISTINCT * FROM shop_order_items) i
LEFT JOIN shop_orders o ON o.order_id = i.order_id
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
LEFT JOIN shop_products p ON p.product_id = i.product_id
