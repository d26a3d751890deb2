SELECT table_name, sum(rows_inserted + rows_updated)::BIGINT AS table_rows, table_rows AS distinct_keys,
       CASE table_name
           WHEN 'dw.dim_customer' THEN (SELECT count(DISTINCT customer_id) FROM raw_customers)
           WHEN 'dw.dim_product' THEN (SELECT count(DISTINCT product_id) FROM raw_products)
       END AS current_rows,
       count(*) AS success_rows, table_rows AS logged_rows
FROM incremental_log
GROUP BY table_name
