-- uses: hotels_latest, weather_latest, matched_bookings
SELECT
    hotel_id,
    bool_or(kind = 'record') AS has_record,
    count(*) FILTER (kind = 'reading') AS weather_day_cnt,
    count(*) FILTER (kind IN ('kept', 'dropped')) AS booking_cnt,
    count(*) FILTER (kind = 'kept') AS kept_cnt,
    CASE
        WHEN booking_cnt = 0 THEN 'no_bookings'
        WHEN weather_day_cnt = 0 THEN 'no_weather'
        WHEN kept_cnt = 0 THEN 'none_kept'
        WHEN NOT has_record THEN 'no_record'
        ELSE 'complete'
    END AS status
FROM (
    SELECT hotel_id, 'record' AS kind FROM hotels_latest
    UNION ALL
    SELECT hotel_id, 'reading' FROM weather_latest
    UNION ALL
    SELECT hotel_id, if(is_kept, 'kept', 'dropped') FROM matched_bookings
)
GROUP BY hotel_id
