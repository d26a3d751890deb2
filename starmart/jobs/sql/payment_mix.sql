WITH paid AS (
    SELECT payment_type, payment_installments AS parts, coalesce(payment_value, 0) AS paid,
           (SELECT date_trunc('month', min(order_purchase_timestamp))::DATE FROM raw_orders o
            WHERE o.order_id = p.order_id) AS purchase_month
    FROM raw_payments p
)
SELECT purchase_month, payment_type, count(*) AS payments, sum(paid)::DECIMAL(20, 2) AS amount,
       sum(if(parts = 1, paid, 0))::DECIMAL(20, 2) AS amount_single,
       sum(if(parts BETWEEN 2 AND 6, paid, 0))::DECIMAL(20, 2) AS amount_2_to_6,
       sum(if(parts >= 7, paid, 0))::DECIMAL(20, 2) AS amount_7_up,
       sum(if(parts >= 1, 0, paid))::DECIMAL(20, 2) AS amount_unknown,
       sum(paid)::DOUBLE / nullif(sum(sum(paid)) OVER (PARTITION BY purchase_month), 0)::DOUBLE AS month_share
FROM paid
WHERE purchase_month IS NOT NULL
GROUP BY purchase_month, payment_type
