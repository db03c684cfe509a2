-- uses: message_fields
SELECT
    msg_partition, msg_offset, msg_time, value_bytes, hotel_id,
    fields[2] AS day_text,
    numbers[3] AS avg_tmp,
    CASE
        WHEN fields IS NULL OR len(fields) < 3 THEN 'too_few_fields'
        WHEN hotel_id IS NULL THEN 'bad_hotel_id'
        WHEN len(fields) > 3 OR avg_tmp IS NULL THEN 'bad_temperature'
    END AS reason
FROM message_fields
WHERE source = 'weather'
