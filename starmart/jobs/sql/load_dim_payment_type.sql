SELECT row_number() OVER (ORDER BY min(extract_date), payment_type) AS payment_type_key,
       payment_type, min(extract_date) AS first_extract
FROM raw_payments
WHERE payment_type IS NOT NULL
GROUP BY payment_type
