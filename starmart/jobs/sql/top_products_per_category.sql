SELECT product_category,
       (row_number() OVER (PARTITION BY product_category ORDER BY sum(price) DESC, product_id))::INTEGER AS position,
       product_id, sum(price)::DECIMAL(20, 2) AS revenue, count(*) AS units,
       sum(price)::DOUBLE / nullif(sum(sum(price)) OVER (PARTITION BY product_category), 0)::DOUBLE AS revenue_share
FROM sales
WHERE order_status = 'delivered'
GROUP BY product_category, product_id
QUALIFY position <= 5
