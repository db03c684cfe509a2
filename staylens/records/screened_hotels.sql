-- uses: message_fields
SELECT
    msg_partition, msg_offset, msg_time, value_bytes, fields, hotel_id,
    numbers[6] IS NULL OR numbers[7] IS NULL AS repaired,
    fields[2] AS name,
    fields[3] AS country,
    fields[4] AS city,
    if(repaired, fields[5] || fields[-4], fields[5]) AS address,
    if(repaired, numbers[-3], numbers[6]) AS longitude,
    if(repaired, numbers[-2], numbers[7]) AS latitude,
    if(repaired, fields[-1], array_to_string(fields[8:], ',')) AS geohash,
    CASE
        WHEN fields IS NULL THEN 'no_second_line'
        WHEN fields = [''] THEN 'empty_record'
        WHEN len(fields) < 8 THEN 'too_few_fields'
        WHEN hotel_id IS NULL THEN 'bad_id'
        WHEN longitude IS NULL OR latitude IS NULL THEN 'bad_coordinates'
    END AS reason
FROM message_fields
WHERE source = 'hotel'
