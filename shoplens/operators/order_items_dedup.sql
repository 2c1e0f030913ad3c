-- One row per distinct order line; rows equal in every column are copies.
SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, subtotal
FROM shop_order_items
