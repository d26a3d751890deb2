SELECT customer_id, version_no, customer_city, customer_state, customer_zip_code, effective_date, expiry_date,
       is_current, row_hash
FROM customer_history
