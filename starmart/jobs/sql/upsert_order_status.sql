SELECT order_id, order_item_id, price, coalesce(w.order_status, f.order_status) AS order_status,
       date_key AS order_delivered_date_key,
       (coalesce(w.delivered_date, f.delivered_date) - estimated_date)::INTEGER AS delivery_days, updated_at
FROM facts f
LEFT JOIN winning_updates w USING (order_id)
LEFT JOIN calendar_days ON full_date = coalesce(w.delivered_date, f.delivered_date)
