-- uses: matched_bookings, calendar_weather
WITH unmatched AS (SELECT * EXCLUDE (avg_tmp) FROM matched_bookings WHERE avg_tmp IS NULL),
recent AS (
    SELECT
        u.hotel_id, checkin_day,
        arg_max(avg_tmp, day) AS avg_tmp, min(checkin_day - day) AS age_days
    FROM unmatched u
    JOIN calendar_weather w
        ON w.hotel_id = u.hotel_id AND day BETWEEN checkin_day - 3 AND checkin_day
    WHERE isfinite(avg_tmp)
    GROUP BY ALL
)
SELECT
    folder_year, id, hotel_id, checkin, avg_tmp,
    age_days::INTEGER AS age_days, avg_tmp > 0 AS is_warm
FROM unmatched
LEFT JOIN recent USING (hotel_id, checkin_day)
