-- uses: classed_bookings, weather_latest
-- Every valid booking with its reading, if any, and a 0 or 1 for each count of the summary.
SELECT
    b.*,
    w.avg_tmp,
    coalesce(w.avg_tmp > 0 AND NOT isnan(w.avg_tmp), false) AS is_kept,
    1 AS all_cnt,
    (cnt_child > 0)::INTEGER AS child_cnt,
    (stay_type = 1)::INTEGER AS short_stay_cnt,
    (stay_type = 0)::INTEGER AS erroneous_stay_cnt,
    (stay_type = 2)::INTEGER AS stand_stay_cnt,
    (stay_type = 3)::INTEGER AS stand_extended_stay_cnt,
    (stay_type = 4)::INTEGER AS long_stay_cnt
FROM classed_bookings b
LEFT JOIN weather_latest w ON w.hotel_id = b.hotel_id AND w.day_text = b.checkin
