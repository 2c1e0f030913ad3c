-- The mart rebuilt over all events; a month is marked if one of its orders counts differently since December 2024.
WITH e AS (
    SELECT order_id, CAST(updated_at AS TIMESTAMPTZ) AS ts, lower(trim(status)) AS status
    FROM order_updates WHERE status IS NOT NULL
), l AS (
    SELECT order_id, arg_max(status, (ts, status)) AS now,
           arg_max(status, (ts, status)) FILTER (ts < TIMESTAMPTZ '2024-12-01 00:00:00+00') AS before
    FROM e GROUP BY 1
), v AS (SELECT order_id, SUM(subtotal) AS value FROM shop_order_items GROUP BY 1),
o AS (
    SELECT strftime(o.order_date, '%Y-%m') AS month, o.customer_id, v.value,
           COALESCE(lower(COALESCE(l.now, o.status)) = 'completed', FALSE) AS counts,
           COALESCE(lower(COALESCE(l.before, o.status)) = 'completed', FALSE) AS counted
    FROM shop_orders o LEFT JOIN l ON l.order_id = o.order_id LEFT JOIN v ON v.order_id = o.order_id
), m AS (
    SELECT month, COUNT(*) FILTER (counts) AS total_orders,
           COUNT(DISTINCT customer_id) FILTER (counts) AS unique_customers,
           CAST(SUM(value) FILTER (counts) AS DECIMAL(18,2)) AS revenue, bool_or(counts <> counted) AS recomputed
    FROM o GROUP BY 1 HAVING COUNT(*) FILTER (counts) > 0
), p AS (SELECT *, lag(revenue) OVER (ORDER BY month NULLS LAST) AS prev_month_revenue FROM m)
SELECT month, total_orders, unique_customers, revenue, prev_month_revenue,
       CAST(CASE WHEN prev_month_revenue <> 0 THEN CAST(
           sign((revenue - prev_month_revenue) * prev_month_revenue)
           * ((CAST(abs(revenue - prev_month_revenue) * 100 AS HUGEINT) * 2000 + CAST(abs(prev_month_revenue) * 100 AS HUGEINT))
              // (CAST(abs(prev_month_revenue) * 100 AS HUGEINT) * 2)) AS DECIMAL(18,1)) / 10 END AS DECIMAL(18,1)) AS mom_growth_pct,
       recomputed
FROM p
