SELECT *, min(load_date) FILTER (acceptable) OVER (PARTITION BY order_id, order_item_id) AS key_loaded_on
FROM (
    SELECT l.*, b.load_date,
           l.reason IS NULL
           AND (SELECT min(extract_date) FROM raw_customers m WHERE m.customer_id = l.customer_id) <= b.load_date
           AND (SELECT min(extract_date) FROM raw_products m WHERE m.product_id = l.product_id) <= b.load_date
           AND (SELECT min(extract_date) FROM raw_sellers m WHERE m.seller_id = l.seller_id) <= b.load_date AS acceptable
    FROM order_lines l
    JOIN batches b ON l.extract_date <= b.load_date AND l.order_extract_date <= b.load_date
)
