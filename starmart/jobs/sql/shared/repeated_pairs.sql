SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_orders,
       a.orders AS orders_a, b.orders AS orders_b
FROM baskets a
JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL
HAVING count(*) >= 2
