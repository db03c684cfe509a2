-- uses: screened_bookings
SELECT folder_year, id, hotel_id, srch_ci, srch_co, srch_children_cnt, reason
FROM screened_bookings
WHERE reason IS NOT NULL
