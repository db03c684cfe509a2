-- Every delivered line with its role in its file, its fields and its three integers.
WITH lines AS (
    SELECT
        *,
        try_cast(regexp_extract(file_path, '^year=([0-9]{4})/', 1) AS INTEGER) AS folder_year,
        regexp_full_match(file_path, 'year=[0-9]{4}/[^_./][^/]*\.csv') AS is_data,
        NOT regexp_matches(line_text, '[^\x00-\x20]') AS is_blank,
        list_transform(
            regexp_extract_all(line_text || ';', '("(?:\\"|[^"])*"|[^;]*);', 1),
            lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '\"', '"'), field), '')
        ) AS fields,
        list_transform(fields, lambda field: try_cast(regexp_extract(
            field, '^[\x00-\x20]*([+-]?[0-9]+)(?:\.[0-9]*)?[\x00-\x20]*$', 1
        ) AS BIGINT)) AS integers
    FROM booking_csv_lines
)
SELECT
    file_path, folder_year, is_data, line_text, fields, integers,
    CASE
        WHEN is_blank THEN 'blank'
        WHEN line_no = min(line_no) FILTER (NOT is_blank) OVER (PARTITION BY file_path)
            THEN 'header'
        ELSE 'booking'
    END AS role,
    integers[1] AS id,
    integers[11] AS hotel_id,
    try_cast(integers[10] AS INTEGER) AS cnt_child,
    id IS NOT NULL AND hotel_id IS NOT NULL AND cnt_child IS NOT NULL AS is_valid
FROM lines
