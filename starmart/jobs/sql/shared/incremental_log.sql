WITH outcomes AS (
    SELECT (SELECT min(load_date) FROM batches) AS load_date, 'dw.dim_date' AS table_name, 'inserted' AS outcome
    FROM calendar_days
    UNION ALL
    SELECT min(extract_date), 'dw.dim_payment_type', 'inserted'
    FROM raw_payments WHERE payment_type IS NOT NULL GROUP BY payment_type
    UNION ALL SELECT extract_date, 'dw.dim_seller', 'inserted' FROM seller_rows WHERE is_first
    UNION ALL SELECT extract_date, 'dw.dim_customer', if(version_no = 1, 'inserted', 'updated') FROM customer_history
    UNION ALL SELECT extract_date, 'dw.dim_customer', 'skipped' FROM applied_customer_rows WHERE NOT changes
    UNION ALL SELECT extract_date, 'dw.dim_product', if(version_no = 1, 'inserted', 'updated') FROM product_history
    UNION ALL SELECT extract_date, 'dw.dim_product', 'skipped' FROM applied_product_rows WHERE NOT changes
    UNION ALL SELECT load_date, 'dw.fact_orders', 'inserted' FROM appended_facts
    UNION ALL
    SELECT load_date, 'dw.fact_orders', 'skipped'
    FROM lines_per_batch WHERE key_loaded_on IS NULL OR key_loaded_on > load_date
), loads AS (
    SELECT load_date,
           unnest(['dw.dim_date', 'dw.dim_payment_type', 'dw.dim_seller', 'dw.dim_customer', 'dw.dim_product',
                   'dw.fact_orders']) AS table_name
    FROM batches
)
SELECT strftime(load_date, 'batch_%Y%m%d_0000') AS batch_id, table_name,
       count(*) FILTER (outcome = 'inserted') AS rows_inserted,
       count(*) FILTER (outcome = 'updated') AS rows_updated,
       count(*) FILTER (outcome = 'skipped') AS rows_skipped,
       'success' AS status
FROM loads
LEFT JOIN outcomes USING (load_date, table_name)
GROUP BY ALL
