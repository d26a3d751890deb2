SELECT order_id, last(order_status ORDER BY updated_at, row_id) AS order_status, max(updated_at) AS updated_at,
       last(order_delivered_customer_date ORDER BY updated_at, row_id)
           FILTER (order_delivered_customer_date IS NOT NULL) AS delivered_at,
       count(DISTINCT (updated_at, order_status)) AS changes
FROM raw_order_updates
WHERE order_id IS NOT NULL AND order_status IS NOT NULL AND updated_at IS NOT NULL
GROUP BY order_id
