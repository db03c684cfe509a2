-- uses: calendar_weather, bookings_typed
WITH days AS (
    SELECT w.hotel_id, day, avg_tmp, count(b.id) AS demand
    FROM calendar_weather w
    LEFT JOIN bookings_typed b ON b.hotel_id = w.hotel_id AND b.checkin = w.day_text
    WHERE abs(avg_tmp) <= 90
    GROUP BY ALL
)
SELECT
    hotel_id,
    count(*) AS day_cnt,
    regr_slope(demand, avg_tmp) AS slope,
    regr_intercept(demand, avg_tmp) AS intercept,
    if(min(demand) < max(demand), regr_r2(demand, avg_tmp), NULL) AS r_squared
FROM days
GROUP BY hotel_id
HAVING day_cnt >= 30 AND min(avg_tmp) < max(avg_tmp)
