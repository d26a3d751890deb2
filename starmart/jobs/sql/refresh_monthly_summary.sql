WITH counting AS (
    SELECT load_date, purchase_month, order_id, price
    FROM appended_facts WHERE order_status NOT IN ('canceled', 'unavailable')
)
SELECT r.load_date, r.purchase_month, r.new_lines, count(*) AS line_items,
       sum(price)::DECIMAL(20, 2) AS gross_revenue, count(DISTINCT order_id) AS order_count
FROM (SELECT load_date, purchase_month, count(*) AS new_lines FROM counting GROUP BY ALL) r
JOIN counting f ON f.purchase_month = r.purchase_month AND f.load_date <= r.load_date
GROUP BY ALL
