-- Per catalog product: lines charged at, below or above list price, and the half-up mean charged price.
WITH g AS (
    SELECT p.product_id, p.price AS list_price, COUNT(*) AS lines,
           COUNT(*) FILTER (WHERE i.unit_price < p.price) AS discounted_lines,
           COUNT(*) FILTER (WHERE i.unit_price > p.price) AS above_list_lines,
           CAST(SUM(i.unit_price) * 100 AS HUGEINT) AS cents,
           COUNT(i.unit_price) AS priced
    FROM shop_order_items i
    JOIN shop_products p ON p.product_id = i.product_id
    GROUP BY p.product_id, p.price
)
SELECT product_id, list_price, lines, discounted_lines, above_list_lines,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + priced) // (2 * NULLIF(priced, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS mean_unit_price
FROM g
