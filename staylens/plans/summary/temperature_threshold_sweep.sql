-- uses: matched_bookings, tie_order
SELECT *,
    list_extract(
        (FROM tie_order), list_position([*COLUMNS('stay_cnt')], greatest(*COLUMNS('stay_cnt')))
    ) AS most_popular
FROM (
    SELECT threshold, hotel_id, sum(COLUMNS('_cnt$'))::BIGINT
    FROM (SELECT *, unnest([-5, 0, 5, 10, 15, 20]) AS threshold FROM matched_bookings)
    WHERE folder_year = 2016 AND avg_tmp > threshold AND NOT isnan(avg_tmp)
    GROUP BY ALL
)
