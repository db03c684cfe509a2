-- uses: hotels_latest
WITH RECURSIVE listings AS (
    SELECT *,
        translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS house
    FROM hotels_latest
),
links AS (
    SELECT a.hotel_id, b.hotel_id AS other_id
    FROM listings a JOIN listings b USING (house, geohash)
    WHERE house <> '' AND geohash <> ''
    UNION
    SELECT a.hotel_id, b.hotel_id
    FROM listings a JOIN listings b USING (longitude, latitude)
    WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
),
reached AS (
    SELECT hotel_id, hotel_id AS origin FROM listings
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (hotel_id) WHERE origin < other_id
)
SELECT hotel_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY hotel_id
