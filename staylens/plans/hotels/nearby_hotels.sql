-- uses: hotels_latest
-- Every pair of located hotels at most five kilometres apart, by the haversine formula.
WITH located AS (
    SELECT hotel_id, radians(longitude) AS east, radians(latitude) AS north
    FROM hotels_latest
    WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
)
SELECT a.hotel_id, b.hotel_id AS other_id, 2 * 6371 * asin(least(1, sqrt(
    sin((a.north - b.north) / 2) ^ 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ^ 2
))) AS distance_km
FROM located a
JOIN located b ON b.north BETWEEN a.north - 0.001 AND a.north + 0.001 AND a.hotel_id <> b.hotel_id
WHERE distance_km <= 5
