SELECT l.* REPLACE (
           (SELECT sum(payment_value)::DECIMAL(20, 2) FROM raw_payments p
            WHERE p.order_id = l.order_id AND p.extract_date <= l.load_date) AS payment_value,
           (SELECT round(avg(review_score))::SMALLINT FROM raw_reviews r
            WHERE r.order_id = l.order_id AND r.extract_date <= l.load_date) AS review_score
       ),
       (SELECT max(version_no) FROM customer_history v
        WHERE v.customer_id = l.customer_id AND v.effective_date <= l.load_date) AS customer_version,
       (SELECT max(version_no) FROM product_history v
        WHERE v.product_id = l.product_id AND v.effective_date <= l.load_date) AS product_version
FROM lines_per_batch l
WHERE acceptable AND load_date = key_loaded_on
