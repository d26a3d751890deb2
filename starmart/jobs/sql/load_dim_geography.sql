WITH addresses(zip_code, city, state) AS (
    SELECT customer_zip_code_prefix::VARCHAR, customer_city, customer_state FROM raw_customers
    UNION ALL SELECT seller_zip_code_prefix::VARCHAR, seller_city, seller_state FROM raw_sellers
), winners AS (
    SELECT zip_code, city, state, count(*) OVER (PARTITION BY zip_code) AS spellings
    FROM addresses
    WHERE city IS NOT NULL AND state IS NOT NULL
    GROUP BY zip_code, city, state
    QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY count(*) DESC, state, city) = 1
)
SELECT row_number() OVER (ORDER BY zip_code) AS geography_key, zip_code, city, state,
       coalesce(spellings, 0) AS spellings, latitude, longitude
FROM (SELECT zip_code FROM addresses WHERE zip_code IS NOT NULL UNION SELECT zip_code FROM centroids)
LEFT JOIN winners USING (zip_code)
LEFT JOIN centroids USING (zip_code)
