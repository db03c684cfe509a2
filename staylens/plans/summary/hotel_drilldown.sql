-- uses: kept_bookings, summary_preview_top20
SELECT id, hotel_id, checkin, checkout, avg_tmp, stay_type, cnt_child
FROM kept_bookings
JOIN summary_preview_top20 USING (hotel_id)
WHERE place = 1 AND folder_year = 2016 AND stay_label = most_popular AND cnt_child > 0
