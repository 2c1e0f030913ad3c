-- Completed sales per customer segment; means rounded half-up in exact integer cents.
WITH seg AS (
    SELECT c.segment,
           COUNT(DISTINCT c.customer_id) AS customers,
           COUNT(DISTINCT o.order_id) AS total_orders,
           SUM(i.subtotal) AS revenue,
           CAST(SUM(i.subtotal) * 100 AS HUGEINT) AS cents,
           COUNT(i.subtotal) AS priced
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN shop_customers c ON c.customer_id = o.customer_id
    WHERE o.status = 'completed'
    GROUP BY c.segment
)
SELECT segment, customers, total_orders,
       CAST(revenue AS DECIMAL(18,2)) AS total_revenue,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + priced) // (2 * NULLIF(priced, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_order_value,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + customers) // (2 * NULLIF(customers, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS revenue_per_customer
FROM seg
ORDER BY total_revenue DESC NULLS FIRST
