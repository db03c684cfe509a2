-- uses: kept_bookings, hotels_latest
SELECT
    country, stay_label,
    row_number() OVER (PARTITION BY country, stay_label ORDER BY stay_cnt DESC, hotel_id)::INTEGER
        AS place,
    hotel_id, hotel_name, stay_cnt,
    stay_cnt / sum(stay_cnt) OVER (PARTITION BY country, stay_label) AS share
FROM (
    SELECT country, stay_label, hotel_id, name AS hotel_name, count(*) AS stay_cnt
    FROM kept_bookings
    JOIN hotels_latest USING (hotel_id)
    GROUP BY ALL
)
QUALIFY place <= 3
