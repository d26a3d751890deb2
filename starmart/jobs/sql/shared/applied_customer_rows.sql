SELECT *, row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY customer_id ORDER BY extract_date, row_id) AS changes
FROM (
    SELECT customer_id, customer_city, customer_state, customer_zip_code_prefix::VARCHAR AS customer_zip_code,
           md5(concat(customer_city, customer_state, customer_zip_code_prefix)) AS row_hash,
           extract_date, max(row_id) AS row_id
    FROM raw_customers
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
