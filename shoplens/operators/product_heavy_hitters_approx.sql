-- Products on at least 1% of completed lines with a product, with their exact line counts.
WITH l AS (
    SELECT i.product_id
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    WHERE o.status = 'completed' AND i.product_id IS NOT NULL
), g AS (SELECT product_id, COUNT(*) AS approx_lines FROM l GROUP BY product_id),
t AS (SELECT COUNT(*) AS total FROM l)
SELECT product_id, approx_lines FROM g, t WHERE approx_lines * 100 >= total
