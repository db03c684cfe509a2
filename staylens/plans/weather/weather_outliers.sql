-- uses: weather_latest, hotels_latest, bookings_typed
WITH placed AS (
    SELECT
        hotel_id, day_text, avg_tmp, lower(trim(country)) AS land, lower(trim(city)) AS town,
        if(abs(avg_tmp) <= 90 AND town <> '', avg_tmp, NULL) AS witness
    FROM weather_latest
    LEFT JOIN hotels_latest USING (hotel_id)
),
judged AS (
    SELECT
        hotel_id, day_text, avg_tmp,
        median(witness) OVER city_day AS city_tmp,
        CASE
            WHEN abs(avg_tmp) > 90 THEN 'impossible'
            WHEN round(abs(avg_tmp - city_tmp), 9) > 10
                THEN if(count(witness) OVER city_day < 3, 'disputed', 'far_from_city')
        END AS fault
    FROM placed
    WINDOW city_day AS (PARTITION BY land, town, day_text)
)
SELECT
    j.*,
    (
        SELECT count(*) FROM bookings_typed b
        WHERE b.hotel_id = j.hotel_id AND b.checkin = j.day_text
    ) AS booking_cnt,
    (avg_tmp > 0 AND NOT isnan(avg_tmp)) <> (city_tmp > 0) AS reverses
FROM judged j
WHERE fault IS NOT NULL
