SELECT grouping(year, customer_state, product_category)::INTEGER AS rolled_up, year, customer_state, product_category,
       sum(price)::DECIMAL(20, 2) AS revenue, count(*) AS line_items, count(DISTINCT order_id) AS orders
FROM (SELECT *, year(purchase_date)::SMALLINT AS year FROM sales)
WHERE order_status NOT IN ('canceled', 'unavailable')
GROUP BY CUBE (year, customer_state, product_category)
HAVING count(*) > 0
