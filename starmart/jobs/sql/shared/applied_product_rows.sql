SELECT *, row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY product_id ORDER BY extract_date, row_id) AS changes
FROM (SELECT *, md5(concat(product_category, product_weight_g, product_length_cm)) AS row_hash FROM prepared_products)
WHERE product_id IS NOT NULL
