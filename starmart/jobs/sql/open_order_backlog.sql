WITH spans AS (
    SELECT min(order_purchase_timestamp)::DATE AS opened, max(order_estimated_delivery_date)::DATE AS promised,
           coalesce(max(order_delivered_customer_date)::DATE, DATE '9999-12-31') AS closed
    FROM raw_orders
    WHERE order_id IS NOT NULL
    GROUP BY order_id
    HAVING count(*) FILTER (order_status IN ('canceled', 'unavailable')) = 0
)
SELECT full_date AS snapshot_date, count(opened) AS open_orders, count(*) FILTER (promised < full_date) AS overdue_orders
FROM calendar_days
LEFT JOIN spans ON opened <= full_date AND full_date < closed
GROUP BY ALL
