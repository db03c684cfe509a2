-- uses: matched_bookings, checkin_weather_asof, tie_order
WITH rescued AS (SELECT DISTINCT hotel_id, checkin, is_warm FROM checkin_weather_asof),
counts AS (
    SELECT hotel_id, sum(COLUMNS('_cnt$'))::BIGINT, count(is_warm) AS rescued_cnt
    FROM matched_bookings
    LEFT JOIN rescued USING (hotel_id, checkin)
    WHERE folder_year = 2016 AND (is_kept OR is_warm)
    GROUP BY hotel_id
)
SELECT
    * EXCLUDE (rescued_cnt),
    list_extract(
        (FROM tie_order), list_position([*COLUMNS('stay_cnt')], greatest(*COLUMNS('stay_cnt')))
    ) AS most_popular,
    rescued_cnt
FROM counts
