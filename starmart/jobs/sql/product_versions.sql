SELECT product_id, version_no::BIGINT AS versions,
       (SELECT effective_date FROM product_history v WHERE v.product_id = p.product_id AND version_no = 1) AS first_seen,
       effective_date AS last_changed
FROM product_history p
WHERE is_current AND version_no > 1
