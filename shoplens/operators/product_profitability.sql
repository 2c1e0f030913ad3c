-- Catalog-price profit per product sold in completed orders; margin rounded half-up in integers.
WITH units AS (
    SELECT i.product_id, CAST(SUM(i.quantity) AS BIGINT) AS units_sold
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    WHERE o.status = 'completed'
    GROUP BY i.product_id
), j AS (
    SELECT p.product_id, p.name, p.category, p.price, p.cost, u.units_sold,
           CAST((p.price - p.cost) * 100 AS HUGEINT) AS gross_cents,
           CAST(p.price * 100 AS HUGEINT) AS price_cents
    FROM units u JOIN shop_products p ON p.product_id = u.product_id
)
SELECT product_id, name, category,
       price AS selling_price,
       cost,
       CAST(price - cost AS DECIMAL(18,2)) AS gross_profit,
       CAST(CAST(sign(gross_cents) * sign(price_cents) * ((2 * abs(gross_cents * 1000) + abs(price_cents)) // (2 * NULLIF(abs(price_cents), 0))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS margin_pct,
       units_sold,
       CAST(units_sold * (price - cost) AS DECIMAL(18,2)) AS total_profit
FROM j
ORDER BY total_profit DESC NULLS FIRST, product_id
