SELECT customer_state, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS unique_customers,
       sum(price)::DECIMAL(20, 2) AS revenue,
       (sign(sum(review_score)) * ((200 * abs(sum(review_score)) // nullif(count(review_score), 0) + 1) // 2) * 0.01)
           ::DECIMAL(10, 2) AS avg_satisfaction
FROM sales
WHERE order_status = 'delivered'
GROUP BY customer_state
