-- uses: hotels_parsed
WITH marked AS (
    SELECT *, (name, country, city, address, longitude, latitude, geohash) AS content,
        content IS DISTINCT FROM lag(content) OVER in_order AS is_first
    FROM hotels_parsed
    WINDOW in_order AS (PARTITION BY hotel_id ORDER BY msg_partition, msg_offset)
),
numbered AS (
    SELECT *, (count(*) FILTER (is_first) OVER in_order)::INTEGER AS version_no
    FROM marked
    WINDOW in_order AS (PARTITION BY hotel_id ORDER BY msg_partition, msg_offset)
)
SELECT
    hotel_id, name, country, city, address, longitude, latitude, geohash, version_no,
    msg_partition, msg_offset,
    count(*) OVER (PARTITION BY hotel_id, version_no) AS message_cnt,
    version_no = max(version_no) OVER (PARTITION BY hotel_id) AS is_current
FROM numbered
QUALIFY is_first
