-- Orders that break a load rule, with every broken rule in order.
WITH flagged AS (
    SELECT o.order_id,
           list_filter([
               CASE WHEN o.customer_id IS NULL THEN 'null_customer' END,
               CASE WHEN o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id) THEN 'unknown_customer' END,
               CASE WHEN o.order_date IS NULL THEN 'null_date' END,
               CASE WHEN o.status IS NULL OR lower(trim(o.status)) NOT IN ('completed', 'returned', 'cancelled') THEN 'bad_status' END,
               CASE WHEN o.shipping_country IS NULL THEN 'null_shipping_country' END,
               CASE WHEN NOT EXISTS (SELECT 1 FROM shop_order_items i WHERE i.order_id = o.order_id) THEN 'no_lines' END
           ], lambda r: r IS NOT NULL) AS reasons
    FROM shop_orders o
)
SELECT order_id, reasons FROM flagged WHERE len(reasons) > 0
