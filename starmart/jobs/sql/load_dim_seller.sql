SELECT row_number() OVER (ORDER BY seller_id) AS seller_key, seller_id, seller_city, seller_state, seller_zip_code,
       (SELECT count(*) FROM seller_rows later WHERE later.seller_id = s.seller_id AND later.conflicts) AS conflicting_rows
FROM seller_rows s
WHERE is_first
