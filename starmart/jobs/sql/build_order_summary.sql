SELECT order_id, min(purchase_date) AS purchase_date, count(*) AS line_items,
       count(DISTINCT product_id) AS products, count(DISTINCT seller_id) AS sellers,
       sum(price)::DECIMAL(20, 2) AS total_price, sum(freight_value)::DECIMAL(20, 2) AS total_freight,
       payment_value, review_score, max(delivery_days) AS delivery_days,
       coalesce(bool_or(order_status = 'delivered'), false) AS delivered
FROM facts
GROUP BY ALL
