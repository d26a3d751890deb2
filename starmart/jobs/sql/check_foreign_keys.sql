WITH dangling(table_name, column_name, missing_value, extract_date) AS (
    SELECT 'raw_order_items', 'order_id', order_id, extract_date FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'raw_payments', 'order_id', order_id, extract_date FROM raw_payments ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'raw_reviews', 'order_id', order_id, extract_date FROM raw_reviews ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'raw_orders', 'customer_id', customer_id, extract_date
    FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'raw_order_items', 'product_id', product_id, extract_date
    FROM raw_order_items ANTI JOIN raw_products USING (product_id)
    UNION ALL
    SELECT 'raw_order_items', 'seller_id', seller_id, extract_date
    FROM raw_order_items ANTI JOIN raw_sellers USING (seller_id)
    UNION ALL
    SELECT 'raw_orders', name, moment::DATE::VARCHAR, extract_date
    FROM (UNPIVOT raw_orders ON order_purchase_timestamp, order_delivered_customer_date INTO NAME name VALUE moment)
    WHERE year(moment) NOT BETWEEN 2015 AND 2020
)
SELECT table_name, column_name, missing_value, count(*) AS orphan_rows, min(extract_date) AS first_extract
FROM dangling
WHERE missing_value IS NOT NULL
GROUP BY ALL
