WITH parts AS (
    SELECT order_id, product_id, (payment_value * 100)::HUGEINT AS payment, count(*) AS units,
           sum(price + coalesce(freight_value, 0))::DECIMAL(20, 2) AS billed
    FROM facts GROUP BY ALL
), weighed AS (
    SELECT *, CASE WHEN max(billed) OVER (PARTITION BY order_id) > 0 THEN greatest(billed * 100, 0) ELSE units END::HUGEINT
              AS weight
    FROM parts
), running AS (
    SELECT *, payment * sum(weight) OVER (PARTITION BY order_id ORDER BY product_id)
              // sum(weight) OVER (PARTITION BY order_id) AS paid_so_far
    FROM weighed
)
SELECT order_id, product_id, units, billed,
       ((paid_so_far - lag(paid_so_far, 1, 0) OVER (PARTITION BY order_id ORDER BY product_id))::BIGINT * 0.01)
           ::DECIMAL(20, 2) AS paid
FROM running
