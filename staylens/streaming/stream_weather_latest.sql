-- uses: weather_latest, weather_parsed
SELECT hotel_id, day_text, avg_tmp, avg_tmp > 0 AND NOT isnan(avg_tmp) AS is_warm, accepted_cnt
FROM weather_latest
JOIN (SELECT hotel_id, day_text, count(*) AS accepted_cnt FROM weather_parsed GROUP BY ALL)
    USING (hotel_id, day_text)
