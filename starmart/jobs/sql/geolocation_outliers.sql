WITH points AS (
    SELECT geolocation_zip_code_prefix::VARCHAR AS zip_code, geolocation_lat AS lat, geolocation_lng AS lng
    FROM raw_geolocation
    WHERE isfinite(geolocation_lat) AND isfinite(geolocation_lng)
), judged AS (
    SELECT *, abs(lat - median_lat) > 0.5 OR abs(lng - median_lng) > 0.5 AS stray
    FROM points
    JOIN (
        SELECT zip_code, quantile_disc(lat, 0.5) AS median_lat, quantile_disc(lng, 0.5) AS median_lng
        FROM points GROUP BY ALL
    ) USING (zip_code)
)
SELECT zip_code, count(*) AS points, count(*) FILTER (stray) AS outliers, median_lat, median_lng,
       avg(lat) FILTER (NOT stray) AS clean_lat, avg(lng) FILTER (NOT stray) AS clean_lng
FROM judged
GROUP BY ALL
HAVING outliers > 0
