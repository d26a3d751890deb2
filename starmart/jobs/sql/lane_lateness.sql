SELECT seller_state, customer_state, count(*) AS line_items, count(*) FILTER (delivery_days > 0) AS late_lines,
       list_sort(list(delivery_days))[(count(*) * 50 + 99) // 100] AS p50_days,
       list_sort(list(delivery_days))[(count(*) * 90 + 99) // 100] AS p90_days,
       list_sort(list(delivery_days))[(count(*) * 99 + 99) // 100] AS p99_days,
       max(delivery_days) AS max_days
FROM sales
WHERE order_status = 'delivered' AND delivery_days IS NOT NULL
GROUP BY ALL
