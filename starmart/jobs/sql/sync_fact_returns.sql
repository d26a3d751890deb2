-- All columns but return_key, whose values depend on how the facts were partitioned.
SELECT order_id, customer_id, product_id, date_key AS cancel_date_key, price AS original_price, review_score,
       'customer_request' AS cancellation_reason, TIMESTAMP '2025-01-15 09:00:00' AS etl_loaded_at
FROM facts f
LEFT JOIN winning_updates w USING (order_id)
LEFT JOIN calendar_days ON full_date = updated_at::DATE
WHERE coalesce(w.order_status, f.order_status) = 'canceled'
