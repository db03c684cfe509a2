-- uses: hotel_quarantine, weather_quarantine, bookings_quarantine, hotels_without_record
SELECT *, coalesce(stage = min(stage) FILTER (offenders > 0) OVER (), false) AS ends_run
FROM (
    SELECT 1 AS stage, 'bad_hotel_message' AS cause, count(*) AS offenders FROM hotel_quarantine
    UNION ALL
    SELECT 2, 'bad_weather_message', count(*) FROM weather_quarantine
    UNION ALL
    SELECT 3, 'bad_booking', count(*) FROM bookings_quarantine WHERE folder_year = 2016
    UNION ALL
    SELECT 4, 'hotel_without_record', count(*) FROM hotels_without_record WHERE folder_year = 2016
)
