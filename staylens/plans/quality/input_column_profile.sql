WITH cells AS (
    SELECT 'bookings' AS table_name,
        ['id', 'date_time', 'user_id', 'channel', 'is_package', 'guest_note', 'srch_ci', 'srch_co',
            'srch_adults_cnt', 'srch_children_cnt', 'hotel_id', 'folder_year'] AS names,
        repeat(['string'], 11) || ['int'] AS types,
        list_transform(
            [id, date_time, user_id, channel, is_package, guest_note, srch_ci, srch_co,
                srch_adults_cnt, srch_children_cnt, hotel_id, folder_year::VARCHAR],
            lambda text: strlen(text)
        ) AS lengths
    FROM bookings
    UNION ALL
    SELECT table_name,
        [
            'msg_key', 'msg_value', 'topic', 'msg_partition', 'msg_offset', 'msg_time',
            'msg_time_type'
        ],
        ['binary', 'binary', 'string', 'int', 'bigint', 'timestamp', 'int'],
        [octet_length(msg_key), octet_length(msg_value), strlen(topic), msg_partition, msg_offset,
            epoch_us(msg_time), msg_time_type]
    FROM (
        SELECT 'hotel_messages' AS table_name, * FROM hotel_messages
        UNION ALL
        SELECT 'weather_messages', * FROM weather_messages
    )
)
SELECT
    table_name, column_name, ordinal, data_type,
    count(*) AS row_cnt,
    count(*) - count(bytes) AS null_cnt,
    (max(bytes) FILTER (data_type IN ('string', 'binary')))::INTEGER AS max_bytes
FROM (
    SELECT
        table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS ordinal,
        unnest(types) AS data_type, unnest(lengths) AS bytes
    FROM cells
)
GROUP BY ALL
