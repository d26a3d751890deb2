SELECT row_id, product_id, extract_date,
       coalesce((SELECT min(string_field_1) FROM raw_categories WHERE string_field_0 = product_category_name),
                product_category_name) AS product_category,
       try_cast(product_weight_g::VARCHAR AS DECIMAL(10, 2)) AS product_weight_g,
       try_cast(product_length_cm::VARCHAR AS DECIMAL(8, 2)) AS product_length_cm,
       try_cast(product_height_cm::VARCHAR AS DECIMAL(8, 2)) AS product_height_cm,
       try_cast(product_width_cm::VARCHAR AS DECIMAL(8, 2)) AS product_width_cm
FROM raw_products
