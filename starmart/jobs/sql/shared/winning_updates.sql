SELECT order_id, order_status, updated_at, order_delivered_customer_date::DATE AS delivered_date
FROM complete_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, row_id DESC) = 1
