-- uses: matched_bookings
SELECT
    id,
    count(*) AS row_cnt,
    count(DISTINCT (hotel_id, checkin, checkout, cnt_child)) AS version_cnt,
    count(*) FILTER (is_kept) AS kept_cnt
FROM matched_bookings
GROUP BY id
HAVING row_cnt > 1
