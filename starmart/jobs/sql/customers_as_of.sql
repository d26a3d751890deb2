SELECT customer_id, version_no, customer_city, customer_state, customer_zip_code, effective_date, expiry_date,
       (SELECT count(*) FROM customer_history later
        WHERE later.customer_id = v.customer_id AND later.version_no > v.version_no) AS later_versions
FROM customer_history v
WHERE DATE '2018-05-15' BETWEEN effective_date AND expiry_date
