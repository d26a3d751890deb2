SELECT purchase_date, count(DISTINCT o.order_id) AS orders, count(i.order_id) AS line_items,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
FROM (
    SELECT DISTINCT order_id, order_purchase_timestamp::DATE AS purchase_date
    FROM raw_orders
    WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
      AND order_status NOT IN ('canceled', 'unavailable')
) o
LEFT JOIN raw_order_items i ON i.order_id = o.order_id
GROUP BY ALL
