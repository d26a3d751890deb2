SELECT move_date, from_state, to_state, count(*) AS moves, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (stays > 1) AS returns
FROM (
    SELECT customer_id, effective_date AS move_date, customer_state AS to_state,
           lag(customer_state) OVER (PARTITION BY customer_id ORDER BY version_no) AS from_state,
           row_number() OVER (PARTITION BY customer_id, customer_state ORDER BY version_no) AS stays
    FROM customer_history
)
WHERE from_state <> to_state
GROUP BY ALL
