-- Completed orders, revenue and line mean per calendar year, quarter and customer segment.
WITH g AS (
    SELECT CAST(year(o.order_date) AS INTEGER) AS year,
           CAST(quarter(o.order_date) AS INTEGER) AS quarter,
           c.segment,
           COUNT(DISTINCT o.order_id) AS orders,
           SUM(i.subtotal) AS revenue,
           CAST(SUM(i.subtotal) * 100 AS HUGEINT) AS cents,
           COUNT(i.subtotal) AS priced
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN shop_customers c ON c.customer_id = o.customer_id
    WHERE o.status = 'completed'
    GROUP BY 1, 2, 3
)
SELECT year, quarter, segment, orders,
       CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + priced) // (2 * NULLIF(priced, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_order_value
FROM g
ORDER BY year NULLS LAST, quarter NULLS LAST, revenue DESC NULLS FIRST
