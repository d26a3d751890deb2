SELECT order_id, order_item_id, customer_id, product_id, seller_id, purchase_date, delivered_date, price, freight_value,
       payment_value, payment_installments, payment_type, review_score, order_status, delivery_days
FROM order_lines
