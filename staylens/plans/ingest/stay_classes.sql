-- uses: classed_bookings
SELECT folder_year, id, hotel_id, checkin, checkout, stay_days, stay_type, stay_label
FROM classed_bookings
