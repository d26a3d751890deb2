SELECT date_key, full_date, (isodow(full_date) - 1)::SMALLINT AS day_of_week, dayname(full_date) AS day_name,
       day(full_date)::SMALLINT AS day_of_month, dayofyear(full_date)::SMALLINT AS day_of_year,
       weekofyear(full_date)::SMALLINT AS week_of_year, month(full_date)::SMALLINT AS month_num,
       monthname(full_date) AS month_name, quarter(full_date)::SMALLINT AS quarter, year(full_date)::SMALLINT AS year,
       isodow(full_date) > 5 AS is_weekend, false AS is_holiday,
       (SELECT count(*) FROM raw_orders WHERE order_purchase_timestamp::DATE = full_date) AS purchases,
       (SELECT count(*) FROM raw_orders WHERE order_delivered_customer_date::DATE = full_date) AS deliveries
FROM calendar_days
