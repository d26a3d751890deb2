WITH stored AS (
    SELECT customer_id, arg_max(row_hash, version_no) AS old_hash
    FROM customer_history WHERE effective_date < (SELECT max(extract_date) FROM raw_customers) GROUP BY ALL
), incoming AS (
    SELECT customer_id, list(md5(concat(customer_city, customer_state, customer_zip_code_prefix)) ORDER BY row_id) AS hashes
    FROM raw_customers
    WHERE customer_id IS NOT NULL AND extract_date = (SELECT max(extract_date) FROM raw_customers)
    GROUP BY ALL
)
SELECT customer_id,
       CASE WHEN old_hash IS NULL THEN 'new' WHEN hashes IS NULL THEN 'absent'
            WHEN list_distinct(hashes) = [old_hash] THEN 'unchanged' WHEN hashes[-1] = old_hash THEN 'reverted'
            ELSE 'changed' END AS change,
       old_hash, hashes[-1] AS new_hash, coalesce(len(hashes), 0) AS incoming_rows
FROM stored
FULL JOIN incoming USING (customer_id)
