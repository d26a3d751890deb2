SELECT row_number() OVER (ORDER BY effective_date, customer_id, version_no) AS customer_key,
       customer_id, version_no, customer_city, customer_state, customer_zip_code,
       try_cast(latitude::VARCHAR AS DECIMAL(9, 6))::DOUBLE AS latitude,
       try_cast(longitude::VARCHAR AS DECIMAL(9, 6))::DOUBLE AS longitude,
       effective_date, expiry_date, is_current, row_hash
FROM customer_history
LEFT JOIN centroids ON zip_code = customer_zip_code
