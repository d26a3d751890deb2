SELECT order_id, order_item_id, purchase_date, dayname(purchase_date) AS purchase_day_name,
       full_date AS delivered_date, isodow(full_date) >= 6 AS delivered_on_weekend,
       customer_city, customer_state, product_category, product_weight_g, seller_state, payment_type, order_status,
       price, freight_value, review_score
FROM sales
LEFT JOIN calendar_days ON full_date = sales.delivered_date
