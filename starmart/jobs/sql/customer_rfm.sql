WITH customers AS (
    SELECT customer_id, (max(max(purchase_date)) OVER () - max(purchase_date))::INTEGER AS recency_days,
           count(DISTINCT order_id) AS frequency, sum(price)::DECIMAL(20, 2) AS monetary
    FROM facts
    WHERE order_status NOT IN ('canceled', 'unavailable')
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM customers
