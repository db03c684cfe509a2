-- uses: matched_bookings
SELECT * FROM matched_bookings WHERE is_kept
