SELECT i.*, o.customer_id, o.order_status, o.extract_date AS order_extract_date,
       o.order_purchase_timestamp::DATE AS purchase_date,
       date_trunc('month', o.order_purchase_timestamp)::DATE AS purchase_month,
       o.order_delivered_customer_date::DATE AS delivered_date,
       o.order_estimated_delivery_date::DATE AS estimated_date,
       (o.order_delivered_customer_date::DATE - o.order_estimated_delivery_date::DATE)::INTEGER AS delivery_days,
       p.payment_value, p.payment_installments, p.payment_type, r.review_score,
       CASE
           WHEN NOT EXISTS (SELECT 1 FROM raw_customers m WHERE m.customer_id = o.customer_id) THEN 'unknown_customer'
           WHEN NOT EXISTS (SELECT 1 FROM raw_products m WHERE m.product_id = i.product_id) THEN 'unknown_product'
           WHEN NOT EXISTS (SELECT 1 FROM raw_sellers m WHERE m.seller_id = i.seller_id) THEN 'unknown_seller'
           WHEN coalesce(year(o.order_purchase_timestamp), 0) NOT BETWEEN 2015 AND 2020 THEN 'purchase_date'
           WHEN i.order_item_id IS NULL THEN 'null_item_id'
           WHEN i.price IS NULL THEN 'null_price'
       END AS reason
FROM raw_orders o
JOIN raw_order_items i USING (order_id)
LEFT JOIN (
    SELECT order_id, sum(payment_value)::DECIMAL(20, 2) AS payment_value,
           max(payment_installments) AS payment_installments, max(payment_type) AS payment_type
    FROM raw_payments GROUP BY ALL
) p USING (order_id)
LEFT JOIN (SELECT order_id, round(avg(review_score))::SMALLINT AS review_score FROM raw_reviews GROUP BY ALL) r
    USING (order_id)
