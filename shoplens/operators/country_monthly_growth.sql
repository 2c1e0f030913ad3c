-- Completed revenue per home country and month with the country's previous month and growth.
WITH g AS (
    SELECT c.country, strftime(o.order_date, '%Y-%m') AS month,
           CAST(SUM(i.subtotal) AS DECIMAL(18,2)) AS revenue,
           COUNT(DISTINCT o.order_id) AS orders
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN shop_customers c ON c.customer_id = o.customer_id
    WHERE o.status = 'completed' AND o.order_date IS NOT NULL
    GROUP BY 1, 2
), p AS (
    SELECT *, LAG(revenue) OVER (PARTITION BY country ORDER BY month) AS prev_month_revenue FROM g
), c AS (
    SELECT *, CAST((revenue - prev_month_revenue) * 100 AS HUGEINT) AS dn,
           CAST(prev_month_revenue * 100 AS HUGEINT) AS pc
    FROM p
)
SELECT country, month, revenue, orders, prev_month_revenue,
       CAST(CAST(sign(dn) * sign(pc) * ((2 * abs(dn * 1000) + abs(pc)) // (2 * NULLIF(abs(pc), 0))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS mom_growth_pct
FROM c
