SELECT order_id, order_item_id, purchase_date, price, f.customer_id, c.version_no AS customer_version, customer_state,
       f.product_id, p.version_no AS product_version, product_category,
       purchase_date < c.since OR purchase_date < p.since AS backdated
FROM facts f
JOIN (SELECT *, min(effective_date) OVER (PARTITION BY customer_id) AS since FROM customer_history) c
    ON c.customer_id = f.customer_id AND greatest(purchase_date, c.since) BETWEEN c.effective_date AND c.expiry_date
JOIN (SELECT *, min(effective_date) OVER (PARTITION BY product_id) AS since FROM product_history) p
    ON p.product_id = f.product_id AND greatest(purchase_date, p.since) BETWEEN p.effective_date AND p.expiry_date
