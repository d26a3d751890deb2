WITH addresses AS (
    SELECT customer_id, concat(customer_city, customer_state, customer_zip_code_prefix) AS address,
           max((extract_date, row_id)) AS place
    FROM raw_customers
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, customer_city, customer_state, customer_zip_code_prefix
), moves AS (
    SELECT address = lag(address) OVER (PARTITION BY customer_id ORDER BY place) AS stays FROM addresses
), counts(log_id, table_name, rows_inserted, rows_updated, rows_skipped) AS (
    SELECT 1, 'dw.dim_date', 2192, 0, 0
    UNION ALL SELECT 2, 'dw.dim_payment_type', count(DISTINCT payment_type), 0, 0 FROM raw_payments
    UNION ALL SELECT 3, 'dw.dim_seller', count(DISTINCT seller_id), 0, 0 FROM raw_sellers
    UNION ALL
    SELECT 4, 'dw.dim_customer', count(*) - count(stays), count(*) FILTER (NOT stays), count(*) FILTER (stays) FROM moves
    UNION ALL
    SELECT 5, 'dw.dim_product', count(DISTINCT product_id), count(*) FILTER (changes) - count(DISTINCT product_id),
           count(*) FILTER (NOT changes)
    FROM applied_product_rows
    UNION ALL SELECT 6, 'dw.fact_orders', count(*) - count(reason), 0, count(reason) FROM order_lines
)
SELECT log_id::BIGINT AS log_id, 'batch_20250115_0900' AS batch_id, table_name, rows_inserted, rows_updated,
       rows_skipped, 'success' AS status, TIMESTAMP '2025-01-15 09:00:00' AS run_at
FROM counts
