-- Ordinal codes: 0-based position of each buyer's segment and country among sorted distinct values.
WITH buyers AS (
    SELECT DISTINCT c.customer_id, c.segment, c.country
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN shop_customers c ON c.customer_id = o.customer_id
    WHERE o.status = 'completed'
), seg AS (
    SELECT segment, CAST(ROW_NUMBER() OVER (ORDER BY segment) - 1 AS INTEGER) AS segment_encoded
    FROM (SELECT DISTINCT segment FROM buyers WHERE segment IS NOT NULL)
), cty AS (
    SELECT country, CAST(ROW_NUMBER() OVER (ORDER BY country) - 1 AS INTEGER) AS country_encoded
    FROM (SELECT DISTINCT country FROM buyers WHERE country IS NOT NULL)
)
SELECT b.customer_id, b.segment, b.country, seg.segment_encoded, cty.country_encoded
FROM buyers b
LEFT JOIN seg ON seg.segment = b.segment
LEFT JOIN cty ON cty.country = b.country
