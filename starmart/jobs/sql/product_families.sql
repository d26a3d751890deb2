WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS neighbour
    FROM repeated_pairs
    WHERE shared_orders * 20 >= orders_a AND shared_orders * 20 >= orders_b
), reach(product_id, reached) AS (
    SELECT DISTINCT product_id, product_id FROM facts
    UNION
    SELECT reach.product_id, neighbour FROM reach JOIN links ON links.product_id = reached
)
SELECT product_id, min(reached) AS family_id, count(*) AS family_size,
       (SELECT count(*) FROM links WHERE links.product_id = reach.product_id) AS links
FROM reach
GROUP BY product_id
