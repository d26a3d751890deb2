WITH bound AS (
    SELECT price, v.product_category AS loaded_as, v.is_current, latest.product_category AS restated_as
    FROM appended_facts f
    JOIN product_history v ON v.product_id = f.product_id AND v.version_no = f.product_version
    JOIN product_history latest ON latest.product_id = f.product_id AND latest.is_current
    WHERE order_status = 'delivered'
), amounts(product_category, on_current, on_expired, restated) AS (
    SELECT loaded_as, if(is_current, price, 0), if(is_current, 0, price), 0 FROM bound
    UNION ALL SELECT restated_as, 0, 0, price FROM bound
)
SELECT product_category, sum(on_current + on_expired)::DECIMAL(20, 2) AS revenue_as_loaded,
       sum(on_current)::DECIMAL(20, 2) AS revenue_current_only, sum(on_expired)::DECIMAL(20, 2) AS revenue_expired,
       sum(restated)::DECIMAL(20, 2) AS revenue_restated
FROM amounts
GROUP BY ALL
