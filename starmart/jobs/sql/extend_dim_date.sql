WITH order_days AS (
    SELECT unnest([order_purchase_timestamp, order_delivered_customer_date])::DATE AS full_date, extract_date
    FROM raw_orders
), days AS (
    SELECT *, NULL::DATE AS added_on FROM calendar_days
    UNION ALL
    SELECT (2192 + row_number() OVER (ORDER BY min(extract_date), full_date))::INTEGER, full_date, min(extract_date)
    FROM order_days
    WHERE year(full_date) NOT BETWEEN 2015 AND 2020
    GROUP BY full_date
)
SELECT date_key, full_date, year(full_date)::SMALLINT AS year, weekofyear(full_date)::SMALLINT AS week_of_year,
       (isodow(full_date) - 1)::SMALLINT AS day_of_week, added_on
FROM days
