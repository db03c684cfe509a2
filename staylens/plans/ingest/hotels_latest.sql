-- uses: hotels_parsed
SELECT
    hotel_id, name, country, city, address, longitude, latitude, geohash, msg_partition, msg_offset
FROM hotels_parsed
QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY msg_partition DESC, msg_offset DESC) = 1
