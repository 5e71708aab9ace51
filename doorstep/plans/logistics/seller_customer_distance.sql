WITH places AS (
    SELECT zip_code_prefix AS zip, radians(median(lat)) AS lat, radians(median(lng)) AS lng
    FROM zip_points p WHERE abs(p.lat) <= 90 AND abs(p.lng) <= 180
    GROUP BY zip_code_prefix
)
SELECT order_id, c.zip_code AS customer_zip, s.zip_code AS seller_zip,
       2 * 6371 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2)
           + cos(a.lat) * cos(b.lat) * pow(sin((b.lng - a.lng) / 2), 2))) AS distance_km
FROM records
JOIN loaded_orders USING (order_id)
JOIN loaded_customers c USING (customer_id)
JOIN loaded_sellers s USING (seller_id)
LEFT JOIN places a ON a.zip = s.zip_code
LEFT JOIN places b ON b.zip = c.zip_code
