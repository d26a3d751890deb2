SELECT order_id, order_item_id, load_date, customer_id, customer_version, product_id, product_version, price,
       payment_value, review_score, order_status
FROM appended_facts
