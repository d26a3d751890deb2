WITH cells AS (
    SELECT 'raw_orders' AS table_name, * FROM raw_orders
    UNION ALL BY NAME SELECT 'raw_order_items' AS table_name, * FROM raw_order_items
    UNION ALL BY NAME SELECT 'raw_customers' AS table_name, * EXCLUDE (row_id) FROM raw_customers
    UNION ALL BY NAME SELECT 'raw_products' AS table_name, * EXCLUDE (row_id) FROM raw_products
    UNION ALL BY NAME SELECT 'raw_sellers' AS table_name, * EXCLUDE (row_id) FROM raw_sellers
    UNION ALL BY NAME SELECT 'raw_payments' AS table_name, * FROM raw_payments
    UNION ALL BY NAME SELECT 'raw_reviews' AS table_name, * FROM raw_reviews
), texts AS (
    SELECT table_name, extract_date::DATE AS extract_date, column_name, data_type = 'VARCHAR' AS is_text,
           CASE WHEN data_type <> 'DOUBLE' THEN cell WHEN cell NOT IN ('nan', '-nan') THEN if(cell = '-0.0', '0.0', cell) END
               AS text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM cells)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, extract_date))))
    JOIN information_schema.columns USING (table_name, column_name)
)
SELECT table_name, extract_date, column_name, count(*) AS row_count, count(*) - count(text) AS null_values,
       count(DISTINCT text) AS distinct_values,
       CASE WHEN is_text THEN count(*) FILTER (replace(text, ' ', '') = '') END AS empty_values,
       CASE WHEN is_text THEN max(length(text))::INTEGER END AS max_length
FROM texts
GROUP BY table_name, extract_date, column_name, is_text
