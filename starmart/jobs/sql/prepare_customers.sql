SELECT customer_id, extract_date, customer_city, customer_state, customer_zip_code,
       try_cast(latitude::VARCHAR AS DECIMAL(9, 6))::DOUBLE AS latitude,
       try_cast(longitude::VARCHAR AS DECIMAL(9, 6))::DOUBLE AS longitude
FROM applied_customer_rows
LEFT JOIN centroids ON zip_code = customer_zip_code
