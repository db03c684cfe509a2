-- uses: screened_hotels
SELECT
    msg_partition, msg_offset, hotel_id,
    len(fields)::INTEGER AS field_cnt,
    CASE
        WHEN NOT repaired THEN 'not_repaired'
        WHEN field_cnt = 9 THEN 'joined'
        ELSE 'text_lost'
    END AS outcome,
    address, geohash,
    if(outcome = 'text_lost', array_to_string(fields[6:-5], ','), NULL) AS lost_text
FROM screened_hotels
WHERE reason IS NULL AND len(fields) > 8
