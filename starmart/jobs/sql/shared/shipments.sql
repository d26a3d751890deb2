SELECT f.*,
       2 * 6371 * asin(sqrt(
           sin(radians(c.latitude - s.latitude) / 2) ** 2
           + cos(radians(s.latitude)) * cos(radians(c.latitude)) * sin(radians(c.longitude - s.longitude) / 2) ** 2
       )) AS distance_km
FROM sales f
LEFT JOIN places s ON s.zip_code = f.seller_zip_code
LEFT JOIN places c ON c.zip_code = f.customer_zip_code
