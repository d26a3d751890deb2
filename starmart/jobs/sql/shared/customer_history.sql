SELECT * EXCLUDE (changes),
       (row_number() OVER in_order)::INTEGER AS version_no,
       extract_date AS effective_date,
       coalesce(lead(extract_date) OVER in_order - 1, DATE '9999-12-31') AS expiry_date,
       lead(extract_date) OVER in_order IS NULL AS is_current
FROM applied_customer_rows
WHERE changes
WINDOW in_order AS (PARTITION BY customer_id ORDER BY extract_date, row_id)
