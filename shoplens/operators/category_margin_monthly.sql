-- Per category and month: charged and list revenue with margins over catalog cost, half-up in integers.
WITH l AS (
    SELECT p.category, strftime(o.order_date, '%Y-%m') AS month, i.quantity, i.subtotal, p.price, p.cost
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN shop_products p ON p.product_id = i.product_id
    WHERE o.status = 'completed' AND o.order_date IS NOT NULL
      AND i.quantity IS NOT NULL AND p.cost IS NOT NULL
), g AS (
    SELECT category, month, CAST(SUM(quantity) AS BIGINT) AS units_sold,
           SUM(subtotal) AS charged, SUM(quantity * price) AS list, SUM(quantity * cost) AS cost
    FROM l
    GROUP BY category, month
), c AS (
    SELECT *, CAST((list - cost) * 100 AS HUGEINT) AS lp, CAST(list * 100 AS HUGEINT) AS lc,
           CAST((charged - cost) * 100 AS HUGEINT) AS cp, CAST(charged * 100 AS HUGEINT) AS cc
    FROM g
)
SELECT category, month, units_sold,
       CAST(charged AS DECIMAL(18,2)) AS charged_revenue,
       CAST(list AS DECIMAL(18,2)) AS list_revenue,
       CAST(CAST(sign(lp) * sign(lc) * ((2 * abs(lp * 1000) + abs(lc)) // (2 * NULLIF(abs(lc), 0))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS list_margin_pct,
       CAST(CAST(sign(cp) * sign(cc) * ((2 * abs(cp * 1000) + abs(cc)) // (2 * NULLIF(abs(cc), 0))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS charged_margin_pct
FROM c
