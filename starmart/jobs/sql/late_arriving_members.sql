WITH needs(member_type, member_id, extract_date) AS (
    SELECT 'customer', customer_id, extract_date FROM raw_orders
    UNION ALL SELECT 'product', product_id, extract_date FROM raw_order_items
    UNION ALL SELECT 'seller', seller_id, extract_date FROM raw_order_items
), arrivals(member_type, member_id, arrived) AS (
    SELECT 'customer', customer_id, min(extract_date) FROM raw_customers GROUP BY ALL
    UNION ALL SELECT 'product', product_id, min(extract_date) FROM raw_products GROUP BY ALL
    UNION ALL SELECT 'seller', seller_id, min(extract_date) FROM raw_sellers GROUP BY ALL
)
SELECT member_type, member_id, min(extract_date) AS first_needed, arrived, (arrived - first_needed)::INTEGER AS days_late,
       count(*) FILTER (arrived IS NULL OR extract_date < arrived) AS waiting_rows
FROM needs
LEFT JOIN arrivals USING (member_type, member_id)
WHERE member_id IS NOT NULL
GROUP BY member_type, member_id, arrived
HAVING waiting_rows > 0
