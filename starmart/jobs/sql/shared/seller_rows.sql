SELECT *, seller_zip_code_prefix::VARCHAR AS seller_zip_code,
       seller_id IS NOT NULL AND row_number() OVER in_order = 1 AS is_first,
       seller_id IS NOT NULL AND (
           seller_city IS DISTINCT FROM first_value(seller_city) OVER in_order
           OR seller_state IS DISTINCT FROM first_value(seller_state) OVER in_order
           OR seller_zip_code_prefix IS DISTINCT FROM first_value(seller_zip_code_prefix) OVER in_order
       ) AS conflicts
FROM raw_sellers
WINDOW in_order AS (PARTITION BY seller_id ORDER BY extract_date, row_id)
