WITH kept AS (
    SELECT *, min(purchase_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM facts WHERE order_status NOT IN ('canceled', 'unavailable')
)
SELECT cohort_month, date_diff('month', cohort_month, purchase_month)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
       sum(price)::DECIMAL(20, 2) AS revenue
FROM kept
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM kept GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
