-- The three biggest completed spenders in each home country, ties by smaller customer id.
WITH per AS (
    SELECT c.customer_id, c.country, SUM(i.subtotal) AS total_spent
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN shop_customers c ON c.customer_id = o.customer_id
    WHERE o.status = 'completed'
    GROUP BY c.customer_id, c.country
), r AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY total_spent DESC, customer_id) AS rank
    FROM per
    WHERE total_spent IS NOT NULL
)
SELECT country, CAST(rank AS INTEGER) AS rank, customer_id, CAST(total_spent AS DECIMAL(18,2)) AS total_spent
FROM r
WHERE rank <= 3
