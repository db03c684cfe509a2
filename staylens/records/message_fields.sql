-- The record of every message of both topics, cut at its commas, with each field read as a number.
WITH messages AS (
    SELECT 'hotel' AS source, * FROM hotel_messages
    UNION ALL
    SELECT 'weather' AS source, * FROM weather_messages
),
decoded AS (
    -- The longest beginning of a UTF-8 sequence is one unit; a unit that is no character is U+FFFD.
    SELECT *, coalesce(
        try(decode(msg_value)),
        decode(unhex(array_to_string(list_transform(
            regexp_extract_all(
                hex(msg_value),
                '(?:C[2-9A-F]|D.)[89AB].'
                || '|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
                || '|(?:F0[9AB].|F[123][89AB].|F48.)(?:[89AB].){0,2}'
                || '|..'
            ),
            lambda unit: if(length(unit) = CASE
                WHEN unit < '8' THEN 2 WHEN unit < 'E' THEN 4 WHEN unit < 'F' THEN 6 ELSE 8
            END, unit, 'EFBFBD')
        ), '')))
    ) AS text
    FROM messages
),
cut AS (
    SELECT *, string_split(CASE
        WHEN source = 'weather' THEN text
        WHEN len(string_split(text, chr(10))) > 2 THEN string_split(text, chr(10))[2]
    END, ',') AS fields
    FROM decoded
)
SELECT
    source, msg_partition, msg_offset, msg_time, fields,
    octet_length(msg_value)::INTEGER AS value_bytes,
    if(regexp_full_match(fields[1], '[+-]?[0-9]+'), try_cast(fields[1] AS BIGINT), NULL)
        AS hotel_id,
    list_transform(fields, lambda field: try_cast(regexp_replace(regexp_extract(
        field,
        '^[\x00-\x20]*([+-]?(?:NaN|Infinity|'
        || '(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[dDfF]?))[\x00-\x20]*$',
        1
    ), '[dDfF]$', '') AS DOUBLE)) AS numbers
FROM cut
