SELECT DISTINCT * EXCLUDE (extract_date) FROM raw_order_items
