-- Per trimmed, lower-cased home country: orders of any status and those shipped abroad.
WITH j AS (
    SELECT lower(trim(c.country)) AS home_country,
           lower(trim(o.shipping_country)) <> lower(trim(c.country)) AS abroad
    FROM shop_orders o
    JOIN shop_customers c ON c.customer_id = o.customer_id
    WHERE o.shipping_country IS NOT NULL AND c.country IS NOT NULL
), g AS (
    SELECT home_country, COUNT(*) AS orders, COUNT(*) FILTER (WHERE abroad) AS cross_border
    FROM j GROUP BY home_country
)
SELECT home_country, orders, cross_border,
       CAST(CAST((2 * CAST(cross_border AS HUGEINT) * 1000 + orders) // (2 * orders) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS cross_border_pct
FROM g
