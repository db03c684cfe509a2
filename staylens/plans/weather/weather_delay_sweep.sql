-- uses: screened_weather, intended_dates, bookings_typed
WITH timed AS (
    SELECT
        delay_days, hotel_id, day_text AS checkin, msg_partition, msg_offset,
        avg_tmp > 0 AND NOT isnan(avg_tmp) AS is_warm,
        coalesce(make_timestamp(epoch_us(msg_time))::DATE - day <= delay_days, false) AS in_time
    FROM (SELECT *, unnest([1, 3, 7, 14, 30, 90, 365]) AS delay_days FROM screened_weather)
    LEFT JOIN intended_dates ON date_text = day_text
    WHERE reason IS NULL
),
days AS (
    SELECT
        delay_days, hotel_id, checkin,
        count(*) FILTER (NOT in_time) AS late_cnt,
        arg_max(is_warm, (msg_partition, msg_offset)) AS is_kept,
        arg_max(is_warm AND in_time, (in_time, msg_partition, msg_offset)) AS is_counted
    FROM timed
    GROUP BY ALL
),
checkins AS (SELECT hotel_id, checkin, count(*) AS bookings FROM bookings_typed GROUP BY ALL)
SELECT
    delay_days,
    sum(late_cnt)::BIGINT AS late_message_cnt,
    count(*) FILTER (is_kept <> is_counted) AS wrong_day_cnt,
    coalesce(sum(bookings) FILTER (is_kept), 0)::BIGINT AS kept_cnt,
    coalesce(sum(bookings) FILTER (is_kept AND NOT is_counted), 0)::BIGINT AS missed_cnt,
    coalesce(sum(bookings) FILTER (is_counted AND NOT is_kept), 0)::BIGINT AS surplus_cnt
FROM days
LEFT JOIN checkins USING (hotel_id, checkin)
GROUP BY delay_days
