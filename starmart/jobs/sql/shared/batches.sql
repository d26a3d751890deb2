SELECT extract_date AS load_date FROM raw_orders
UNION SELECT extract_date FROM raw_order_items
UNION SELECT extract_date FROM raw_payments
UNION SELECT extract_date FROM raw_reviews
UNION SELECT extract_date FROM raw_customers
UNION SELECT extract_date FROM raw_products
UNION SELECT extract_date FROM raw_sellers
