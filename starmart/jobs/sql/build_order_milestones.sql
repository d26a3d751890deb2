WITH milestones AS (
    SELECT order_id, min(o.order_purchase_timestamp) AS purchased_at,
           min(updated_at) FILTER (u.order_status = 'shipped') AS shipped_at,
           coalesce(
               last(u.order_delivered_customer_date ORDER BY updated_at, row_id)
                   FILTER (u.order_delivered_customer_date IS NOT NULL),
               max(o.order_delivered_customer_date)
           ) AS delivered_at,
           min(updated_at) FILTER (u.order_status = 'canceled') AS canceled_at
    FROM raw_orders o
    LEFT JOIN complete_updates u USING (order_id)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT *, (shipped_at::DATE - purchased_at::DATE)::INTEGER AS days_to_ship,
       (delivered_at::DATE - shipped_at::DATE)::INTEGER AS days_in_transit,
       (delivered_at::DATE - purchased_at::DATE)::INTEGER AS days_to_deliver,
       coalesce(canceled_at > delivered_at, false) AS canceled_after_delivery
FROM milestones
