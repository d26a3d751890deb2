SELECT order_id, billed::DECIMAL(20, 2) AS billed, paid::DECIMAL(20, 2) AS paid,
       (coalesce(paid, 0) - coalesce(billed, 0))::DECIMAL(20, 2) AS difference,
       CASE WHEN paid IS NULL THEN 'no_payment' WHEN billed IS NULL THEN 'no_items'
            WHEN paid < billed THEN 'underpaid' ELSE 'overpaid' END AS finding
FROM (SELECT order_id, coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS billed FROM raw_order_items GROUP BY ALL)
FULL JOIN (SELECT order_id, coalesce(sum(payment_value), 0) AS paid FROM raw_payments GROUP BY ALL) USING (order_id)
WHERE order_id IS NOT NULL AND billed IS DISTINCT FROM paid
