-- uses: kept_bookings
WITH bands AS (
    SELECT hotel_id, count(*) AS stay_cnt, CASE
        WHEN stay_days = 1 THEN 1
        WHEN stay_days BETWEEN 2 AND 3 THEN 2
        WHEN stay_days BETWEEN 4 AND 7 THEN 3
        WHEN stay_days BETWEEN 8 AND 14 THEN 4
        WHEN stay_days BETWEEN 15 AND 30 THEN 5
        WHEN stay_days BETWEEN 31 AND 90 THEN 6
        ELSE 7
    END AS band_no
    FROM kept_bookings
    WHERE folder_year = 2016
    GROUP BY ALL
)
SELECT
    hotel_id,
    ['one_night', 'short_break', 'week', 'fortnight', 'month', 'residence', 'invalid'][band_no]
        AS band,
    stay_cnt,
    stay_cnt / sum(stay_cnt) OVER (PARTITION BY hotel_id) AS share,
    row_number() OVER (PARTITION BY hotel_id ORDER BY stay_cnt DESC, band_no) = 1 AS is_most_popular
FROM bands
