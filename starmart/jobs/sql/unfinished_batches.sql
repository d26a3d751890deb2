WITH steps(place, table_name) AS (
    VALUES (1, 'dw.dim_date'), (2, 'dw.dim_payment_type'), (3, 'dw.dim_seller'), (4, 'dw.dim_customer'),
           (5, 'dw.dim_product'), (6, 'dw.fact_orders')
), runs AS (
    SELECT batch_id, count(*) FILTER (status = 'failed') AS failed_attempts, max(run_at) AS last_run_at
    FROM audit_history GROUP BY ALL
)
SELECT batch_id, (6 - count(*))::INTEGER AS tables_done, arg_min(table_name, place) AS resume_at,
       failed_attempts, last_run_at
FROM runs r, steps s
WHERE NOT EXISTS (
    SELECT 1 FROM audit_history a WHERE a.batch_id = r.batch_id AND a.table_name = s.table_name AND status = 'success'
)
GROUP BY ALL
