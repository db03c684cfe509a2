-- uses: hotels_latest
WITH strips AS (
    -- A coordinate's strip is the number of dividing lines at or below it.
    SELECT hotel_id, geohash,
        abs(longitude) <= 180 AND abs(latitude) <= 90 AS is_located,
        len(list_filter(range(1, 1024), lambda i: i * 360 / 1024 - 180 <= longitude)) AS east,
        len(list_filter(range(1, 1024), lambda i: i * 180 / 1024 - 90 <= latitude)) AS north
    FROM hotels_latest
),
woven AS (
    SELECT *, list_sum(list_transform(
        range(10), lambda i: (2 * ((east >> i) & 1) + ((north >> i) & 1)) << (2 * i)
    ))::BIGINT AS code
    FROM strips
)
SELECT
    hotel_id, geohash,
    if(is_located, array_to_string(list_transform(
        [15, 10, 5, 0], lambda shift: '0123456789bcdefghjkmnpqrstuvwxyz'[((code >> shift) & 31) + 1]
    ), ''), NULL) AS expected_geohash,
    CASE
        WHEN NOT is_located THEN 'not_located'
        WHEN NOT regexp_full_match(geohash, '[0123456789bcdefghjkmnpqrstuvwxyz]{4}')
            THEN 'malformed'
        WHEN geohash <> expected_geohash THEN 'mismatch'
        ELSE 'ok'
    END AS status
FROM woven
