-- uses: kept_bookings, tie_order
WITH months AS (
    SELECT *,
        list_extract(
            (FROM tie_order), list_position([*COLUMNS('stay_cnt')], greatest(*COLUMNS('stay_cnt')))
        ) AS most_popular
    FROM (
        SELECT
            hotel_id, date_trunc('month', checkin_day)::DATE AS month, sum(COLUMNS('_cnt$'))::BIGINT
        FROM kept_bookings
        GROUP BY ALL
    )
)
SELECT
    m.hotel_id,
    coalesce(left(m.month::VARCHAR, 7), 'unknown') AS checkin_month,
    m.* EXCLUDE (hotel_id, month),
    if(m.month IS NULL, NULL, coalesce(earlier.all_cnt, 0)) AS previous_cnt
FROM months m
LEFT JOIN months earlier
    ON earlier.hotel_id = m.hotel_id AND (earlier.month + INTERVAL 1 MONTH)::DATE = m.month
