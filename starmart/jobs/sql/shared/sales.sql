SELECT f.*, c.customer_city, c.customer_state, c.customer_zip_code, p.product_category, p.product_weight_g,
       s.seller_state, s.seller_zip_code
FROM facts f
JOIN customer_history c ON c.customer_id = f.customer_id AND c.is_current
JOIN product_history p ON p.product_id = f.product_id AND p.is_current
JOIN seller_rows s ON s.seller_id = f.seller_id AND s.is_first
