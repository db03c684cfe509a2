-- uses: screened_weather
SELECT
    hotel_id, day_text,
    count(*) AS message_cnt,
    arg_min(avg_tmp, (msg_partition, msg_offset)) AS first_tmp,
    arg_max(avg_tmp, (msg_partition, msg_offset)) AS last_tmp,
    arg_max(avg_tmp, (msg_time, msg_partition, msg_offset)) AS newest_tmp,
    (first_tmp > 0 AND NOT isnan(first_tmp)) <> (last_tmp > 0 AND NOT isnan(last_tmp))
        AS warm_flipped,
    (newest_tmp > 0 AND NOT isnan(newest_tmp)) <> (last_tmp > 0 AND NOT isnan(last_tmp))
        AS order_matters
FROM screened_weather
WHERE reason IS NULL
GROUP BY hotel_id, day_text
HAVING count(DISTINCT avg_tmp + 0.0) > 1
