-- uses: hotels_latest, weather_latest, bookings_cleaned
SELECT
    (SELECT count(*) FROM bookings WHERE folder_year = 2016) AS booking_rows,
    (SELECT count(*) FROM hotel_messages) AS hotel_message_cnt,
    (SELECT count(*) FROM hotels_latest) AS hotel_cnt,
    (SELECT count(DISTINCT hotel_id) FROM weather_latest) AS weather_hotel_cnt,
    (SELECT count(*) FROM weather_latest) AS weather_day_cnt,
    (SELECT count(*) FROM bookings_cleaned) AS cleaned_rows,
    (SELECT count(DISTINCT hotel_id) FROM bookings_cleaned) AS cleaned_hotel_cnt
