-- uses: kept_bookings
SELECT id, hotel_id, checkin, checkout, avg_tmp, stay_type, cnt_child
FROM kept_bookings
WHERE folder_year = 2016
