-- uses: screened_hotels
SELECT
    msg_partition, msg_offset, hotel_id, name, country, city, address, longitude, latitude, geohash,
    repaired
FROM screened_hotels
WHERE reason IS NULL
