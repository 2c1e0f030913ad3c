-- Buyers per segment and those whose second purchase day is at most 90 days after the first.
WITH d AS (
    SELECT DISTINCT o.customer_id, o.order_date
    FROM shop_orders o
    WHERE o.status = 'completed' AND o.customer_id IS NOT NULL AND o.order_date IS NOT NULL
      AND EXISTS (SELECT 1 FROM shop_order_items i WHERE i.order_id = o.order_id)
), r AS (
    SELECT customer_id, order_date,
           ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date) AS n,
           LEAD(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next_date
    FROM d
), g AS (
    SELECT c.segment, COUNT(*) AS buyers,
           COUNT(*) FILTER (WHERE r.next_date - r.order_date <= 90) AS repeat_buyers
    FROM r JOIN shop_customers c ON c.customer_id = r.customer_id
    WHERE r.n = 1
    GROUP BY c.segment
)
SELECT segment, buyers, repeat_buyers,
       CAST(CAST((2 * CAST(repeat_buyers AS HUGEINT) * 1000 + buyers) // (2 * buyers) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS repeat_rate_pct
FROM g
