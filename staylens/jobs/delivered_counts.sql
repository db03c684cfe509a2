-- uses: stream_booking_files
SELECT
    hotel_id,
    count(*) AS all_cnt,
    count(*) FILTER (cnt_child > 0) AS child_cnt,
    count(*) FILTER (stay_type = 1) AS short_stay_cnt,
    count(*) FILTER (stay_type = 0) AS erroneous_stay_cnt,
    count(*) FILTER (stay_type = 2) AS stand_stay_cnt,
    count(*) FILTER (stay_type = 3) AS stand_extended_stay_cnt,
    count(*) FILTER (stay_type = 4) AS long_stay_cnt
FROM stream_booking_files
WHERE folder_year = 2016
GROUP BY hotel_id
