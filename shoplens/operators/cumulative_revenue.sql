-- Daily completed revenue with running all-time and year-to-date totals.
WITH d AS (
    SELECT o.order_date, CAST(SUM(i.subtotal) AS DECIMAL(18,2)) AS revenue
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    WHERE o.status = 'completed' AND o.order_date IS NOT NULL
    GROUP BY 1
)
SELECT order_date, revenue,
       CAST(SUM(revenue) OVER (ORDER BY order_date) AS DECIMAL(18,2)) AS running_revenue,
       CAST(SUM(revenue) OVER (PARTITION BY year(order_date) ORDER BY order_date) AS DECIMAL(18,2)) AS ytd_revenue
FROM d
ORDER BY 1
