SELECT geolocation_zip_code_prefix::VARCHAR AS zip_code,
       avg(geolocation_lat) FILTER (isfinite(geolocation_lat)) AS latitude,
       avg(geolocation_lng) FILTER (isfinite(geolocation_lng)) AS longitude,
       count(*) AS points
FROM raw_geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY ALL
