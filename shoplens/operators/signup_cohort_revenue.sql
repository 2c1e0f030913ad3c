-- Per signup month: customers, buyers with completed lines and their completed revenue.
WITH per AS (
    SELECT o.customer_id, SUM(i.subtotal) AS revenue
    FROM shop_orders o
    JOIN shop_order_items i ON i.order_id = o.order_id
    WHERE o.status = 'completed'
    GROUP BY o.customer_id
), g AS (
    SELECT strftime(c.signup_date, '%Y-%m') AS signup_month,
           COUNT(*) AS customers,
           COUNT(per.customer_id) AS buyers,
           COALESCE(SUM(per.revenue), 0) AS revenue
    FROM shop_customers c
    LEFT JOIN per ON per.customer_id = c.customer_id
    GROUP BY 1
)
SELECT signup_month, customers, buyers, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(CAST(sign(CAST(revenue * 100 AS HUGEINT)) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + customers) // (2 * customers)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS revenue_per_customer
FROM g
