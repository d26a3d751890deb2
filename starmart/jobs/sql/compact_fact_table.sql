SELECT purchase_month, load_date, count(*) AS line_items, count(DISTINCT order_id) AS orders,
       sum(price)::DECIMAL(20, 2) AS total_price, sum(payment_value)::DECIMAL(20, 2) AS total_payment
FROM appended_facts
GROUP BY ALL
