SELECT *, shared_orders * (SELECT count(DISTINCT order_id) FROM facts) / (orders_a * orders_b) AS lift
FROM repeated_pairs
