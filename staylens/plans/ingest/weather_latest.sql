-- uses: weather_parsed
SELECT hotel_id, day_text, avg_tmp, msg_partition, msg_offset
FROM weather_parsed
QUALIFY row_number() OVER (
    PARTITION BY hotel_id, day_text ORDER BY msg_partition DESC, msg_offset DESC
) = 1
