WITH skipped AS (
    SELECT *, count(*) FILTER (changes) OVER (PARTITION BY product_id ORDER BY extract_date, row_id) AS version_no
    FROM applied_product_rows
    QUALIFY NOT changes
), compared AS (
    SELECT s.row_id,
           unnest(['product_category', 'product_weight_g', 'product_length_cm', 'product_height_cm', 'product_width_cm'])
               AS attribute,
           product_id, s.extract_date,
           unnest([v.product_category, v.product_weight_g::VARCHAR, v.product_length_cm::VARCHAR,
                   v.product_height_cm::VARCHAR, v.product_width_cm::VARCHAR]) AS stored_value,
           unnest([s.product_category, s.product_weight_g::VARCHAR, s.product_length_cm::VARCHAR,
                   s.product_height_cm::VARCHAR, s.product_width_cm::VARCHAR]) AS incoming_value
    FROM skipped s
    JOIN product_history v USING (product_id, version_no)
)
SELECT * FROM compared WHERE stored_value IS DISTINCT FROM incoming_value
