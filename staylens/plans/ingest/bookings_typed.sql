-- uses: screened_bookings
SELECT
    folder_year, typed_id AS id, typed_hotel_id AS hotel_id,
    nullif(srch_ci, '') AS checkin, nullif(srch_co, '') AS checkout, cnt_child
FROM screened_bookings
WHERE reason IS NULL
