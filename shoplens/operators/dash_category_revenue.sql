-- Completed revenue, orders and revenue share (half-up in integers) per product category.
WITH cat AS (
    SELECT p.category,
           SUM(i.subtotal) AS revenue,
           CAST(SUM(i.subtotal) * 100 AS HUGEINT) AS cents,
           COUNT(DISTINCT i.order_id) AS orders
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN shop_products p ON p.product_id = i.product_id
    WHERE o.status = 'completed'
    GROUP BY p.category
), tot AS (SELECT CAST(SUM(cents) AS HUGEINT) AS total_cents FROM cat)
SELECT category, CAST(revenue AS DECIMAL(18,2)) AS revenue, orders,
       CAST(CAST(sign(cents) * sign(total_cents) * ((2 * abs(cents * 1000) + abs(total_cents)) // (2 * NULLIF(abs(total_cents), 0))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS revenue_pct
FROM cat, tot
ORDER BY revenue DESC NULLS FIRST
