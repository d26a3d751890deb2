SELECT order_id, f.order_item_id, f.load_date, f.price, o.payment_value, o.payment_installments, o.payment_type,
       o.review_score, f.payment_value AS old_payment_value, f.review_score AS old_review_score,
       o.payment_value IS DISTINCT FROM f.payment_value
       OR o.review_score IS DISTINCT FROM f.review_score
       OR o.payment_installments IS DISTINCT FROM (
           SELECT max(payment_installments) FROM raw_payments p
           WHERE p.order_id = f.order_id AND p.extract_date <= f.load_date)
       OR o.payment_type IS DISTINCT FROM (
           SELECT max(payment_type) FROM raw_payments p
           WHERE p.order_id = f.order_id AND p.extract_date <= f.load_date) AS restated
FROM appended_facts f
JOIN (SELECT DISTINCT order_id, payment_value, payment_installments, payment_type, review_score FROM order_lines) o
    USING (order_id)
