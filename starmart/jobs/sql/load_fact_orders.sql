-- All columns but order_key, whose values depend on how the lines were partitioned.
SELECT order_id, order_item_id, customer_id, customer_state, product_id, product_category, seller_id, payment_type,
       bought.date_key AS order_purchase_date_key, delivered.date_key AS order_delivered_date_key,
       price, freight_value, payment_value, payment_installments, review_score, delivery_days, order_status,
       'batch_20250115_0900' AS etl_batch_id
FROM sales
JOIN calendar_days bought ON bought.full_date = purchase_date
LEFT JOIN calendar_days delivered ON delivered.full_date = delivered_date
