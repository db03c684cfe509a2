-- uses: matched_bookings, screened_weather, tie_order
WITH old_weather AS (
    SELECT hotel_id, day_text AS checkin, arg_max(avg_tmp, (msg_partition, msg_offset)) AS old_tmp
    FROM screened_weather
    WHERE reason IS NULL AND epoch_us(msg_time) < epoch_us(TIMESTAMP '2017-01-01')
    GROUP BY ALL
),
classes AS (
    SELECT
        hotel_id, stay_label, -list_position((FROM tie_order), stay_label) AS precedence,
        count(*) FILTER (was_kept) AS old_stays,
        count(*) FILTER (is_kept) AS new_stays,
        count(*) FILTER (is_kept AND NOT was_kept) AS gained,
        count(*) FILTER (was_kept AND NOT is_kept) AS lost
    FROM (
        SELECT *, coalesce(old_tmp > 0 AND NOT isnan(old_tmp), false) AS was_kept
        FROM matched_bookings
        LEFT JOIN old_weather USING (hotel_id, checkin)
        WHERE folder_year = 2016
    )
    GROUP BY hotel_id, stay_label
)
SELECT
    hotel_id,
    sum(old_stays)::BIGINT AS old_cnt,
    sum(new_stays)::BIGINT AS new_cnt,
    sum(gained)::BIGINT AS gained_cnt,
    sum(lost)::BIGINT AS lost_cnt,
    arg_max(stay_label, (old_stays, precedence)) FILTER (old_stays > 0) AS old_popular,
    arg_max(stay_label, (new_stays, precedence)) FILTER (new_stays > 0) AS new_popular
FROM classes
GROUP BY hotel_id
HAVING gained_cnt > 0 OR lost_cnt > 0
