-- Completed revenue per month against the same calendar month one year earlier.
WITH g AS (
    SELECT date_trunc('month', o.order_date) AS m, CAST(SUM(i.subtotal) AS DECIMAL(18,2)) AS revenue
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    WHERE o.status = 'completed' AND o.order_date IS NOT NULL
    GROUP BY 1
), j AS (
    SELECT g.m, g.revenue, p.revenue AS prev_year_revenue,
           CAST((g.revenue - p.revenue) * 100 AS HUGEINT) AS dn, CAST(p.revenue * 100 AS HUGEINT) AS pc
    FROM g LEFT JOIN g p ON p.m = g.m - INTERVAL 12 MONTH
)
SELECT strftime(m, '%Y-%m') AS month, revenue, prev_year_revenue,
       CAST(CAST(sign(dn) * sign(pc) * ((2 * abs(dn * 1000) + abs(pc)) // (2 * NULLIF(abs(pc), 0))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS yoy_growth_pct
FROM j
ORDER BY 1
