SELECT product_category, year(purchase_date)::SMALLINT AS year, quarter(purchase_date)::SMALLINT AS quarter,
       count(*) AS line_items, sum(price)::DECIMAL(20, 2) AS ordered_value,
       count(*) FILTER (order_status = 'canceled') AS returned_lines,
       sum(if(order_status = 'canceled', price, 0))::DECIMAL(20, 2) AS returned_value,
       avg(if(order_status = 'canceled', 1, 0)) AS return_rate
FROM sales
GROUP BY ALL
