SELECT order_id, order_item_id, customer_id, product_id, seller_id, price, extract_date, reason,
       reason NOT IN ('unknown_customer', 'unknown_product') AS fatal
FROM order_lines
WHERE reason IS NOT NULL
