SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM (SELECT DISTINCT order_id, product_id FROM facts)
