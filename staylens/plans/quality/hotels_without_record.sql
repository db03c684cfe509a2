-- uses: kept_bookings, hotels_latest
SELECT folder_year, hotel_id, count(*) AS kept_cnt
FROM kept_bookings
ANTI JOIN hotels_latest USING (hotel_id)
GROUP BY ALL
