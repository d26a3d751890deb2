WITH keyed(table_name, key_value, item_no, content) AS (
    SELECT 'raw_orders', order_id, NULL::SMALLINT, hash(o) FROM (SELECT * EXCLUDE (extract_date) FROM raw_orders) o
    UNION ALL
    SELECT 'raw_order_items', order_id, order_item_id, hash(product_id, seller_id, price, freight_value)
    FROM raw_order_items WHERE order_item_id IS NOT NULL
    UNION ALL
    SELECT 'raw_sellers', seller_id, NULL, hash(seller_zip_code_prefix, seller_city, seller_state) FROM raw_sellers
    UNION ALL
    SELECT 'raw_categories', string_field_0, NULL, hash(string_field_1) FROM raw_categories
)
SELECT table_name, key_value, item_no, count(*) AS row_count, count(DISTINCT content) AS variants
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
