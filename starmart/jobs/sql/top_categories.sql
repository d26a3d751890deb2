-- Means are rounded in whole numbers, since DuckDB divides in floating point.
SELECT product_category, count(DISTINCT order_id) AS orders, sum(price)::DECIMAL(20, 2) AS revenue,
       (sign(sum(review_score)) * ((200 * abs(sum(review_score)) // nullif(count(review_score), 0) + 1) // 2) * 0.01)
           ::DECIMAL(10, 2) AS avg_review,
       (sign(sum(delivery_days)) * ((20 * abs(sum(delivery_days)) // nullif(count(delivery_days), 0) + 1) // 2) * 0.1)
           ::DECIMAL(10, 1) AS avg_delivery_days
FROM sales
WHERE order_status = 'delivered'
GROUP BY product_category
ORDER BY revenue DESC, product_category NULLS LAST
LIMIT 20
