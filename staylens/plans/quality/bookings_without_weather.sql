-- uses: matched_bookings, weather_latest
SELECT folder_year, id, hotel_id, checkin, CASE
    WHEN hotel_id NOT IN (SELECT hotel_id FROM weather_latest) THEN 'no_hotel_weather'
    WHEN checkin IS NULL THEN 'no_checkin'
    ELSE 'no_such_day'
END AS reason
FROM matched_bookings
WHERE avg_tmp IS NULL
