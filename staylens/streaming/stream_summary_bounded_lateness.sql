-- uses: screened_bookings, screened_weather, lenient_dates, intended_dates, tie_order
-- The result when everything arrives in one run, so that only an event's own time can be late.
WITH valid AS (SELECT * FROM screened_bookings WHERE reason IS NULL),
accepted AS (SELECT * FROM screened_weather WHERE reason IS NULL),
readings AS (
    SELECT accepted.*,
        make_timestamp(epoch_us(msg_time))::DATE AS sent_day,
        year(coalesce(day, sent_day))::INTEGER AS folder_year,
        coalesce(sent_day - day <= 14, false) AS in_time
    FROM accepted
    LEFT JOIN intended_dates ON date_text = day_text
),
warm AS (
    SELECT hotel_id, day_text, arg_max(avg_tmp, (msg_partition, msg_offset)) AS last_tmp
    FROM readings
    WHERE in_time
    GROUP BY ALL
    HAVING last_tmp > 0 AND NOT isnan(last_tmp)
),
stays AS (
    SELECT
        folder_year, typed_hotel_id AS hotel_id, cnt_child,
        departure.parsed_date::DATE - arrival.parsed_date::DATE AS stay_days,
        due.day IS NOT NULL AND coalesce(sent.day - due.day <= 14, true) AS in_time,
        in_time AND last_tmp IS NOT NULL AS is_kept
    FROM valid
    LEFT JOIN intended_dates due ON due.date_text = srch_ci
    LEFT JOIN intended_dates sent ON sent.date_text = date_time
    LEFT JOIN lenient_dates arrival ON arrival.date_text = srch_ci
    LEFT JOIN lenient_dates departure ON departure.date_text = srch_co
    LEFT JOIN warm ON warm.hotel_id = typed_hotel_id AND warm.day_text = srch_ci
),
events AS (
    SELECT
        folder_year, hotel_id, cnt_child, stay_days, is_kept,
        NOT in_time AS is_late_booking, false AS is_late_reading
    FROM stays
    WHERE is_kept OR NOT in_time
    UNION ALL
    SELECT folder_year, hotel_id, NULL, NULL, false, false, true FROM readings WHERE NOT in_time
),
counts AS (
    SELECT
        folder_year, hotel_id,
        count(*) FILTER (is_kept) AS all_cnt,
        count(*) FILTER (is_kept AND cnt_child > 0) AS child_cnt,
        count(*) FILTER (is_kept AND stay_days < 2) AS short_stay_cnt,
        count(*) FILTER (is_kept AND coalesce(stay_days > 30, true)) AS erroneous_stay_cnt,
        count(*) FILTER (is_kept AND stay_days BETWEEN 2 AND 7) AS stand_stay_cnt,
        count(*) FILTER (is_kept AND stay_days BETWEEN 8 AND 14) AS stand_extended_stay_cnt,
        count(*) FILTER (is_kept AND stay_days BETWEEN 15 AND 30) AS long_stay_cnt,
        count(*) FILTER (is_late_booking) AS set_aside_booking_cnt,
        count(*) FILTER (is_late_reading) AS set_aside_reading_cnt
    FROM events
    GROUP BY ALL
)
SELECT
    * EXCLUDE (set_aside_booking_cnt, set_aside_reading_cnt),
    if(all_cnt > 0, list_extract(
        (FROM tie_order), list_position([*COLUMNS('stay_cnt')], greatest(*COLUMNS('stay_cnt')))
    ), NULL) AS most_popular,
    set_aside_booking_cnt,
    set_aside_reading_cnt
FROM counts
