WITH cards AS (
    SELECT seller_id, seller_state, count(DISTINCT order_id) AS orders,
           count(*) FILTER (order_status = 'canceled') AS canceled_lines,
           coalesce(sum(price) FILTER (order_status = 'delivered'), 0)::DECIMAL(20, 2) AS revenue,
           avg((delivery_days > 0)::INTEGER) FILTER (order_status = 'delivered') AS late_share,
           avg(review_score) FILTER (order_status = 'delivered') AS avg_review
    FROM seller_rows
    LEFT JOIN facts USING (seller_id)
    WHERE is_first
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY seller_state ORDER BY revenue DESC) AS state_rank FROM cards
