SELECT order_id, order_item_id, customer_id, customer_state, product_id, product_category, seller_id,
       date_key AS order_purchase_date_key, price, order_status
FROM sales
JOIN calendar_days ON full_date = purchase_date
