SELECT order_id, order_item_id, min(extract_date) AS first_extract,
       row_number() OVER (ORDER BY min(extract_date), order_id, order_item_id) AS order_key
FROM raw_order_items
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
GROUP BY order_id, order_item_id
