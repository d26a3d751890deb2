WITH versions AS (
    SELECT 'customer' AS dimension, customer_id AS member_id, version_no, effective_date, row_hash FROM customer_history
    UNION ALL
    SELECT 'product', product_id, version_no, effective_date, row_hash FROM product_history
)
SELECT dimension, member_id, version_no, effective_date,
       coalesce(lead(effective_date) OVER in_order - 1, DATE '9999-12-31') AS expiry_date,
       lead(effective_date) OVER in_order IS NULL AS is_current, row_hash
FROM versions
WHERE effective_date < (SELECT max(load_date) FROM batches)
WINDOW in_order AS (PARTITION BY dimension, member_id ORDER BY version_no)
