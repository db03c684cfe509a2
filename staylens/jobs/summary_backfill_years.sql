-- uses: stream_summary_corrections, hotels_latest
SELECT folder_year, hotel_id, name AS hotel_name, s.* EXCLUDE (folder_year, hotel_id)
FROM stream_summary_corrections s
LEFT JOIN hotels_latest USING (hotel_id)
