-- uses: hotels_parsed
SELECT
    hotel_id, name, country, city, address,
    if(longitude = 0, 0, longitude) AS longitude,
    if(latitude = 0, 0, latitude) AS latitude,
    geohash,
    count(*) AS copies
FROM hotels_parsed
WHERE NOT isnan(longitude) AND NOT isnan(latitude)
GROUP BY ALL
HAVING copies > 1
