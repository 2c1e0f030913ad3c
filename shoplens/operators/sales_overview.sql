-- Headline of completed sales; the line mean is rounded half-up in exact integer cents.
WITH lines AS (
    SELECT o.order_id, o.customer_id, i.subtotal
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    WHERE o.status = 'completed'
), agg AS (
    SELECT SUM(subtotal) AS revenue,
           CAST(SUM(subtotal) * 100 AS HUGEINT) AS cents,
           COUNT(subtotal) AS priced,
           COUNT(DISTINCT order_id) AS total_orders,
           COUNT(DISTINCT customer_id) AS unique_customers
    FROM lines
)
SELECT CAST(revenue AS DECIMAL(18,2)) AS total_revenue,
       total_orders,
       unique_customers,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + priced) // (2 * NULLIF(priced, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_item_value
FROM agg
