WITH texts AS (
    SELECT 'raw_orders' AS table_name, NULL AS row_id, unnest(['order_id', 'order_status']) AS column_name,
           unnest([order_id, order_status]) AS text, unnest([50, 20]) AS longest
    FROM raw_orders
    UNION ALL
    SELECT 'raw_payments', NULL, 'payment_type', payment_type, 30 FROM raw_payments
    UNION ALL
    SELECT 'raw_customers', row_id, unnest(['customer_id', 'customer_city', 'customer_state', 'customer_zip_code_prefix']),
           unnest([customer_id, customer_city, customer_state, customer_zip_code_prefix::VARCHAR]), unnest([50, 100, 2, 10])
    FROM raw_customers
    UNION ALL
    SELECT 'raw_sellers', row_id, unnest(['seller_id', 'seller_city', 'seller_state', 'seller_zip_code_prefix']),
           unnest([seller_id, seller_city, seller_state, seller_zip_code_prefix::VARCHAR]), unnest([50, 100, 2, 10])
    FROM raw_sellers
    UNION ALL
    SELECT 'raw_products', row_id, unnest(['product_id', 'product_category_name']),
           unnest([product_id, product_category]), unnest([50, 100])
    FROM prepared_products
), measures AS (
    SELECT row_id, unnest(['product_weight_g', 'product_length_cm', 'product_height_cm', 'product_width_cm']) AS name,
           unnest([product_weight_g, product_length_cm, product_height_cm, product_width_cm]) AS measure,
           unnest([99999999.995, 999999.995, 999999.995, 999999.995])::DOUBLE AS too_large
    FROM raw_products
)
SELECT table_name, row_id, column_name, length(text) > longest AS over_limit FROM texts
UNION ALL
SELECT 'raw_products', row_id, name, CASE WHEN NOT isnan(measure) THEN abs(measure) >= too_large END FROM measures
