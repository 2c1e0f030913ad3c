-- Monthly revenue mart over staged orders: lower-cased completed status, orders without lines kept.
WITH l AS (
    SELECT order_id, SUM(subtotal) AS total
    FROM shop_order_items
    GROUP BY order_id
), staged AS (
    SELECT o.order_id, o.customer_id, strftime(o.order_date, '%Y-%m') AS month,
           CAST(l.total AS DECIMAL(18,2)) AS order_total
    FROM shop_orders o
    LEFT JOIN l ON l.order_id = o.order_id
    WHERE lower(o.status) = 'completed'
), m AS (
    SELECT month, COUNT(DISTINCT order_id) AS total_orders,
           COUNT(DISTINCT customer_id) AS unique_customers,
           CAST(SUM(order_total) AS DECIMAL(18,2)) AS revenue
    FROM staged
    GROUP BY month
), p AS (
    SELECT *, LAG(revenue) OVER (ORDER BY month ASC NULLS LAST) AS prev_month_revenue
    FROM m
), c AS (
    SELECT *, CAST((revenue - prev_month_revenue) * 100 AS HUGEINT) AS dn,
           CAST(prev_month_revenue * 100 AS HUGEINT) AS pc
    FROM p
)
SELECT month, total_orders, unique_customers, revenue, prev_month_revenue,
       CAST(CAST(sign(dn) * sign(pc) * ((2 * abs(dn * 1000) + abs(pc)) // (2 * NULLIF(abs(pc), 0))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS mom_growth_pct
FROM c
ORDER BY month ASC NULLS LAST
