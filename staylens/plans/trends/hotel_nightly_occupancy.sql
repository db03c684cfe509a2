-- uses: classed_bookings
SELECT
    hotel_id,
    checkin_day + nights_before::INTEGER AS night,
    count(*) AS stay_cnt,
    count(*) FILTER (cnt_child > 0) AS child_cnt,
    count(*) FILTER (nights_before = 0) AS arrival_cnt
FROM (
    SELECT *, unnest(range(stay_days)) AS nights_before
    FROM classed_bookings
    WHERE is_plain AND stay_days BETWEEN 1 AND 30
)
GROUP BY ALL
