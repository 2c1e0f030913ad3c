-- Product pairs found together in at least 20 completed baskets, with support, confidence and lift.
WITH b AS (
    SELECT DISTINCT i.order_id, i.product_id
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    WHERE o.status = 'completed' AND i.product_id IS NOT NULL
), n AS (SELECT COUNT(DISTINCT order_id) AS n FROM b),
single AS (SELECT product_id, COUNT(*) AS f FROM b GROUP BY product_id),
pairs AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS together
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
    GROUP BY 1, 2
    HAVING COUNT(*) >= 20
)
SELECT p.product_a, p.product_b, p.together, sa.f AS orders_a, sb.f AS orders_b,
       CAST(p.together AS DOUBLE) / CAST(n.n AS DOUBLE) AS support,
       CAST(p.together AS DOUBLE) / CAST(sa.f AS DOUBLE) AS confidence_a_to_b,
       CAST(p.together AS DOUBLE) / CAST(sb.f AS DOUBLE) AS confidence_b_to_a,
       CAST(p.together AS DOUBLE) * CAST(n.n AS DOUBLE) / (CAST(sa.f AS DOUBLE) * CAST(sb.f AS DOUBLE)) AS lift
FROM pairs p
JOIN single sa ON sa.product_id = p.product_a
JOIN single sb ON sb.product_id = p.product_b
CROSS JOIN n
