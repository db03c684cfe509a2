-- uses: calendar_weather, classed_bookings
WITH gaps AS (
    SELECT
        hotel_id,
        day + 1 AS gap_start,
        lead(day) OVER (PARTITION BY hotel_id ORDER BY day) - 1 AS gap_end
    FROM calendar_weather
    QUALIFY gap_end >= gap_start
)
SELECT g.*, (gap_end - gap_start + 1)::INTEGER AS gap_days, count(b.id) AS lost_cnt
FROM gaps g
LEFT JOIN (FROM classed_bookings WHERE is_plain) b
    ON b.hotel_id = g.hotel_id AND b.checkin_day BETWEEN gap_start AND gap_end
GROUP BY ALL
