-- uses: matched_bookings, tie_order
SELECT
    * EXCLUDE (mean_stay_days),
    list_extract(
        (FROM tie_order), list_position([*COLUMNS('stay_cnt')], greatest(*COLUMNS('stay_cnt')))
    ) AS most_popular,
    mean_stay_days
FROM (
    SELECT
        coalesce(list_filter(range(-20, 40, 5), lambda top: top >= avg_tmp)[1], 40)::INTEGER
            AS band_top,
        sum(COLUMNS('_cnt$'))::BIGINT,
        avg(stay_days) FILTER (stay_days BETWEEN 1 AND 30) AS mean_stay_days
    FROM matched_bookings
    WHERE NOT isnan(avg_tmp)
    GROUP BY band_top
)
