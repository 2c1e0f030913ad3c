-- Order lines that break a load rule, one row per item id, with every broken rule in order.
WITH per AS (
    SELECT item_id, COUNT(*) AS copies,
           any_value(order_id) AS order_id, any_value(product_id) AS product_id,
           any_value(quantity) AS quantity, any_value(unit_price) AS unit_price,
           any_value(subtotal) AS subtotal
    FROM shop_order_items
    GROUP BY item_id
), flagged AS (
    SELECT p.item_id, p.order_id, p.copies,
           list_filter([
               CASE WHEN p.copies > 1 THEN 'repeated' END,
               CASE WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id) THEN 'unknown_order' END,
               CASE WHEN p.product_id IS NULL THEN 'null_product' END,
               CASE WHEN p.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products x WHERE x.product_id = p.product_id) THEN 'unknown_product' END,
               CASE WHEN p.quantity IS NULL OR p.quantity <= 0 THEN 'bad_quantity' END,
               CASE WHEN p.subtotal IS NULL THEN 'null_subtotal' END,
               CASE WHEN p.subtotal IS NOT NULL AND p.quantity IS NOT NULL AND p.subtotal <> p.quantity * p.unit_price THEN 'subtotal_mismatch' END
           ], lambda r: r IS NOT NULL) AS reasons
    FROM per p
)
SELECT item_id, order_id, copies, reasons FROM flagged WHERE len(reasons) > 0
