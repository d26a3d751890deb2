SELECT row_number() OVER (ORDER BY effective_date, product_id, version_no) AS product_key,
       product_id, version_no, product_category, product_weight_g, product_length_cm, product_height_cm,
       product_width_cm, effective_date, expiry_date, is_current, row_hash
FROM product_history
