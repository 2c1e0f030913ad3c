-- Completed sales per product category; means and shares rounded half-up in exact integers.
WITH lines AS (
    SELECT i.order_id, i.quantity, i.subtotal, p.category, p.price
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN shop_products p ON p.product_id = i.product_id
    WHERE o.status = 'completed'
), cat AS (
    SELECT category,
           COUNT(DISTINCT order_id) AS total_orders,
           CAST(SUM(quantity) AS BIGINT) AS units_sold,
           SUM(subtotal) AS revenue,
           CAST(SUM(subtotal) * 100 AS HUGEINT) AS cents,
           CAST(SUM(price) * 100 AS HUGEINT) AS price_cents,
           COUNT(price) AS price_lines
    FROM lines
    GROUP BY category
), tot AS (
    SELECT CAST(SUM(cents) AS HUGEINT) AS total_cents FROM cat
)
SELECT category,
       total_orders,
       units_sold,
       CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(CAST(sign(price_cents) * ((2 * abs(price_cents) + price_lines) // (2 * NULLIF(price_lines, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_price,
       CAST(CAST(sign(cents) * sign(total_cents) * ((2 * abs(cents * 1000) + abs(total_cents)) // (2 * NULLIF(abs(total_cents), 0))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS revenue_pct
FROM cat, tot
ORDER BY revenue DESC NULLS FIRST
