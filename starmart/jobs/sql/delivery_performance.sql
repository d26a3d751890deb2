SELECT ['Early', 'On Time', 'Slightly Late', 'Late (7+ days)']
           [1 + (delivery_days > 0)::INTEGER + (delivery_days > 3)::INTEGER + (delivery_days > 7)::INTEGER]
           AS delivery_bucket,
       count(*) AS orders,
       (sign(sum(review_score)) * ((200 * abs(sum(review_score)) // nullif(count(review_score), 0) + 1) // 2) * 0.01)
           ::DECIMAL(10, 2) AS avg_review
FROM facts
WHERE order_status = 'delivered' AND delivery_days IS NOT NULL
GROUP BY ALL
