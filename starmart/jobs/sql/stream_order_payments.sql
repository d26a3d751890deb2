SELECT o.order_id, order_status, o.extract_date AS order_extract, p.extract_date AS payment_extract,
       payment_type, payment_value
FROM raw_orders o
LEFT JOIN raw_payments p ON p.order_id = o.order_id AND abs(p.extract_date - o.extract_date) <= 100
WHERE o.order_id IS NOT NULL
