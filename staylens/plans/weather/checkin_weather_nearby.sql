-- uses: bookings_without_weather, nearby_hotels, weather_latest
WITH missing AS (
    SELECT hotel_id, checkin, count(*) AS booking_cnt
    FROM bookings_without_weather
    WHERE checkin IS NOT NULL
    GROUP BY ALL
),
donors AS (
    SELECT m.hotel_id, checkin, other_id AS donor_id, distance_km, avg_tmp
    FROM missing m
    JOIN nearby_hotels USING (hotel_id)
    JOIN weather_latest w ON w.hotel_id = other_id AND w.day_text = checkin AND isfinite(avg_tmp)
    QUALIFY row_number() OVER (PARTITION BY m.hotel_id, checkin ORDER BY distance_km, other_id) = 1
)
SELECT * FROM missing LEFT JOIN donors USING (hotel_id, checkin)
