SELECT year(purchase_date)::SMALLINT AS year, monthname(purchase_date) AS month_name,
       month(purchase_date)::SMALLINT AS month_num,
       sum(price)::DECIMAL(20, 2) AS gross_revenue, sum(freight_value)::DECIMAL(20, 2) AS total_freight,
       sum(payment_value)::DECIMAL(20, 2) AS total_payment_collected,
       count(DISTINCT order_id) AS order_count, count(*) AS line_items
FROM facts
WHERE order_status NOT IN ('canceled', 'unavailable')
GROUP BY ALL
