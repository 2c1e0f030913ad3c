-- Orders per shipping country and status as stored, with the status's share of the country.
WITH g AS (
    SELECT shipping_country, status, COUNT(*) AS orders
    FROM shop_orders
    GROUP BY 1, 2
), t AS (
    SELECT *, SUM(orders) OVER (PARTITION BY shipping_country) AS total FROM g
)
SELECT shipping_country, status, orders,
       CAST(CAST((2 * CAST(orders AS HUGEINT) * 1000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS share_pct
FROM t
