SELECT (floor(distance_km / 250) * 250)::INTEGER AS band_km, count(*) AS line_items, avg(distance_km) AS avg_km,
       avg(freight_value::DOUBLE) AS avg_freight, avg(delivery_days) AS avg_delivery_days
FROM shipments
WHERE order_status = 'delivered'
GROUP BY ALL
