WITH candidates(table_name, column_name, is_null) AS (
    SELECT 'dw.dim_customer', 'customer_id', customer_id IS NULL FROM raw_customers
    UNION ALL SELECT 'dw.dim_product', 'product_id', product_id IS NULL FROM raw_products
    UNION ALL SELECT 'dw.dim_seller', 'seller_id', seller_id IS NULL FROM raw_sellers
    UNION ALL
    SELECT 'dw.fact_orders',
           unnest(['order_item_id', 'price', 'customer_key', 'product_key', 'seller_key', 'order_purchase_date_key']),
           unnest([
               order_item_id IS NULL,
               price IS NULL,
               (customer_id IN (SELECT customer_id FROM raw_customers)) IS NOT TRUE,
               (product_id IN (SELECT product_id FROM raw_products)) IS NOT TRUE,
               (seller_id IN (SELECT seller_id FROM raw_sellers)) IS NOT TRUE,
               (year(purchase_date) BETWEEN 2015 AND 2020) IS NOT TRUE
           ])
    FROM order_lines
)
SELECT table_name, column_name, count(*) AS rows_checked, count(*) FILTER (is_null) AS null_rows
FROM candidates
GROUP BY ALL
