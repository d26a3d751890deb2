WITH chosen AS (
    SELECT order_id, month, count(*) OVER in_month / ceil(count(*) OVER in_month / 10) AS weight
    FROM (SELECT order_id, min(purchase_month) AS month FROM facts GROUP BY ALL)
    WINDOW in_month AS (PARTITION BY month)
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY md5(order_id), order_id) <= ceil(count(*) OVER in_month / 10)
)
SELECT month AS purchase_month, order_id, order_item_id, product_id, price, weight
FROM facts
JOIN chosen USING (order_id)
