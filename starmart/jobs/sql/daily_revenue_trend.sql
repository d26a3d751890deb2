WITH days AS (
    SELECT full_date, coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
    FROM calendar_days
    LEFT JOIN facts ON purchase_date = full_date AND order_status NOT IN ('canceled', 'unavailable')
    GROUP BY ALL
)
SELECT *,
       (SELECT sum(revenue) FROM days WHERE full_date BETWEEN d.full_date - 6 AND d.full_date)
           ::DECIMAL(20, 2) AS revenue_7d,
       (SELECT sum(revenue) FROM days WHERE full_date BETWEEN date_trunc('year', d.full_date) AND d.full_date)
           ::DECIMAL(20, 2) AS revenue_ytd,
       (SELECT revenue FROM days WHERE full_date = d.full_date - 364) AS revenue_year_ago
FROM days d
