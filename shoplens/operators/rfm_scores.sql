-- Recency, frequency and monetary quintile scores from each buyer's position in a sorted list.
WITH per AS (
    SELECT c.customer_id,
           CAST(DATE '2024-12-31' - MAX(o.order_date) AS INTEGER) AS recency,
           COUNT(DISTINCT o.order_id) AS frequency,
           CAST(SUM(i.subtotal) AS DECIMAL(18,2)) AS monetary
    FROM shop_order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN shop_customers c ON c.customer_id = o.customer_id
    WHERE o.status = 'completed'
    GROUP BY c.customer_id
), pos AS (
    SELECT *,
           ROW_NUMBER() OVER (ORDER BY recency DESC NULLS FIRST, customer_id) AS ri,
           ROW_NUMBER() OVER (ORDER BY frequency ASC NULLS FIRST, customer_id) AS fi,
           ROW_NUMBER() OVER (ORDER BY monetary ASC NULLS FIRST, customer_id) AS mi,
           COUNT(*) OVER () AS n
    FROM per
), s AS (
    SELECT customer_id, recency, frequency, monetary,
           CAST(1 + (5 * (ri - 1)) // n AS INTEGER) AS r_score,
           CAST(1 + (5 * (fi - 1)) // n AS INTEGER) AS f_score,
           CAST(1 + (5 * (mi - 1)) // n AS INTEGER) AS m_score
    FROM pos
)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_cell
FROM s
