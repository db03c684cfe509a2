-- uses: kept_bookings, tie_order
SELECT *,
    list_extract(
        (FROM tie_order), list_position([*COLUMNS('stay_cnt')], greatest(*COLUMNS('stay_cnt')))
    ) AS most_popular
FROM (SELECT folder_year, hotel_id, sum(COLUMNS('_cnt$'))::BIGINT FROM kept_bookings GROUP BY ALL)
