-- uses: calendar_weather, hotels_latest
SELECT
    geohash,
    left(day_text, 7) AS year_month,
    count(DISTINCT hotel_id) AS hotel_cnt,
    count(*) AS reading_cnt,
    min(avg_tmp) AS min_tmp,
    median(avg_tmp) AS median_tmp,
    max(avg_tmp) AS max_tmp,
    avg((avg_tmp > 0)::INTEGER) AS warm_share
FROM calendar_weather
JOIN hotels_latest USING (hotel_id)
WHERE isfinite(avg_tmp) AND regexp_full_match(geohash, '[0123456789bcdefghjkmnpqrstuvwxyz]{4}')
GROUP BY ALL
