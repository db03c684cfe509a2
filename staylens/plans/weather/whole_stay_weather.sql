-- uses: kept_bookings, calendar_weather
WITH stays AS (SELECT * FROM kept_bookings WHERE stay_days BETWEEN 1 AND 30),
periods AS (
    SELECT
        s.hotel_id, checkin_day, stay_days,
        count(day) AS reading_cnt,
        count(*) FILTER (avg_tmp <= 0) AS cold_cnt,
        min(avg_tmp) AS min_tmp,
        avg(avg_tmp) AS mean_tmp,
        arg_max(avg_tmp, day) - arg_min(avg_tmp, day) AS tmp_change
    FROM (SELECT DISTINCT hotel_id, checkin_day, stay_days FROM stays) s
    LEFT JOIN (FROM calendar_weather WHERE isfinite(avg_tmp)) w
        ON w.hotel_id = s.hotel_id AND day BETWEEN checkin_day AND checkin_day + stay_days
    GROUP BY s.hotel_id, checkin_day, stay_days
)
SELECT id, hotel_id, checkin, checkout, reading_cnt, cold_cnt, min_tmp, mean_tmp, tmp_change
FROM stays
JOIN periods USING (hotel_id, checkin_day, stay_days)
