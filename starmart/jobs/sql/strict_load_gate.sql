WITH oversized AS (
    SELECT table_name, row_id FROM sized_values WHERE over_limit
), checked(table_name, extract_date, bad) AS (
    SELECT 'dw.dim_payment_type', extract_date, length(payment_type) > 30 FROM raw_payments
    UNION ALL
    SELECT 'dw.dim_seller', extract_date,
           seller_id IS NULL OR conflicts OR row_id IN (SELECT row_id FROM oversized WHERE table_name = 'raw_sellers')
    FROM seller_rows
    UNION ALL
    SELECT 'dw.dim_customer', extract_date,
           customer_id IS NULL OR row_id IN (SELECT row_id FROM oversized WHERE table_name = 'raw_customers')
    FROM raw_customers
    UNION ALL
    SELECT 'dw.dim_product', extract_date,
           product_id IS NULL OR row_id IN (SELECT row_id FROM oversized WHERE table_name = 'raw_products')
    FROM raw_products
    UNION ALL
    SELECT 'dw.fact_orders', extract_date,
           reason NOT IN ('unknown_customer', 'unknown_product') OR length(order_id) > 50 OR length(order_status) > 20
    FROM order_lines
)
SELECT table_name, extract_date, count(*) AS rows_checked, count(*) FILTER (bad) AS bad_rows,
       if(bad_rows > 0, 'failed', 'success') AS status
FROM checked
GROUP BY table_name, extract_date
