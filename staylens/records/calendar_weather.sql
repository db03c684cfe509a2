-- uses: weather_latest
SELECT hotel_id, day_text, try_cast(day_text AS DATE) AS day, avg_tmp
FROM weather_latest
WHERE regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(day_text AS DATE) >= DATE '0001-01-01'
