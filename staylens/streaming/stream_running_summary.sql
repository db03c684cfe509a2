-- uses: kept_bookings, hotels_latest, tie_order
SELECT
    hotel_id, name AS hotel_name, c.* EXCLUDE (hotel_id, opening_cnt),
    list_extract(
        (FROM tie_order), list_position([*COLUMNS('stay_cnt')], greatest(*COLUMNS('stay_cnt')))
    ) AS most_popular,
    opening_cnt
FROM (
    SELECT
        hotel_id, sum(COLUMNS('_cnt$'))::BIGINT, count(*) FILTER (folder_year = 2016) AS opening_cnt
    FROM kept_bookings
    GROUP BY hotel_id
) c
LEFT JOIN hotels_latest USING (hotel_id)
