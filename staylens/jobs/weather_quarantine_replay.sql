-- uses: message_fields, weather_quarantine, weather_latest
-- Instead of mending a line and parsing it again, this reads it with one tolerant pattern.
WITH cut AS (
    SELECT msg_partition, msg_offset, regexp_extract(
        array_to_string(fields, ','),
        '^\s*([+-]?[0-9]+)(?:\.0*)?\s*(?:,([^,]*),|;([^,;]*);)[\x00-\x20]*([+-]?(?:NaN|Infinity|'
        || '(?:[0-9]+(?:\.[0-9]*|,[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))'
        || '([dDfF]| ?°?C)?[\x00-\x20]*$',
        ['id', 'comma_day', 'semicolon_day', 'reading', 'suffix']
    ) AS part
    FROM message_fields
    SEMI JOIN weather_quarantine USING (msg_partition, msg_offset)
    WHERE source = 'weather'
),
mended AS (
    SELECT
        try_cast(part.id AS BIGINT) AS hotel_id,
        coalesce(part.comma_day, '') || coalesce(part.semicolon_day, '') AS day_text,
        try_cast(replace(part.reading, ',', '.') AS DOUBLE) AS avg_tmp,
        msg_partition, msg_offset
    FROM cut
    WHERE hotel_id IS NOT NULL AND CASE
        WHEN part.suffix LIKE '%C' THEN regexp_matches(part.reading, '[0-9]$')
        WHEN part.suffix <> '' THEN regexp_matches(part.reading, '[0-9.]$')
        ELSE true
    END
),
rivals AS (
    SELECT *, true AS is_mended FROM mended
    UNION ALL
    SELECT *, false FROM weather_latest SEMI JOIN mended USING (hotel_id, day_text)
)
SELECT
    * EXCLUDE (is_mended),
    max(avg_tmp) FILTER (NOT is_mended) OVER hotel_day AS previous_tmp,
    CASE
        WHEN previous_tmp IS NULL THEN 'inserted'
        WHEN is_mended THEN 'updated'
        ELSE 'stale'
    END AS change
FROM rivals
WINDOW hotel_day AS (PARTITION BY hotel_id, day_text)
QUALIFY (msg_partition, msg_offset) = max((msg_partition, msg_offset)) OVER hotel_day
