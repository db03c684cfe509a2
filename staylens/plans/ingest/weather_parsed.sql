-- uses: screened_weather
SELECT msg_partition, msg_offset, hotel_id, day_text, avg_tmp
FROM screened_weather
WHERE reason IS NULL
