-- Completed revenue per month with the previous row's revenue and growth rounded half-up in integers.
WITH lines AS (
    SELECT o.order_id, strftime(o.order_date, '%Y-%m') AS month, i.subtotal
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    WHERE o.status = 'completed'
), m AS (
    SELECT month,
           CAST(SUM(subtotal) AS DECIMAL(18,2)) AS revenue,
           COUNT(DISTINCT order_id) AS orders
    FROM lines
    GROUP BY month
), p AS (
    SELECT month, revenue, orders,
           LAG(revenue) OVER (ORDER BY month ASC NULLS LAST) AS prev_month_revenue
    FROM m
), c AS (
    SELECT *, CAST((revenue - prev_month_revenue) * 100 AS HUGEINT) AS dn,
           CAST(prev_month_revenue * 100 AS HUGEINT) AS pc
    FROM p
)
SELECT month, revenue, orders, prev_month_revenue,
       CAST(CAST(sign(dn) * sign(pc) * ((2 * abs(dn * 1000) + abs(pc)) // (2 * NULLIF(abs(pc), 0))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS mom_growth_pct
FROM c
ORDER BY month ASC NULLS LAST
