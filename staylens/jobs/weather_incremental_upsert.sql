-- uses: screened_weather, weather_latest
WITH runs AS (
    SELECT *, bool_or(epoch_us(msg_time) >= epoch_us(TIMESTAMP '2017-01-01'))
        OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS is_second
    FROM screened_weather
),
keys AS (
    SELECT
        hotel_id, day_text,
        arg_max(avg_tmp, (msg_partition, msg_offset)) FILTER (NOT is_second) AS previous_tmp,
        bool_or(is_second) AS in_second,
        arg_max(is_second, (msg_partition, msg_offset)) AS second_wins
    FROM runs
    WHERE reason IS NULL
    GROUP BY ALL
)
SELECT w.*, previous_tmp, CASE
    WHEN previous_tmp IS NULL THEN 'inserted'
    WHEN second_wins THEN 'updated'
    WHEN in_second THEN 'stale'
    ELSE 'untouched'
END AS change
FROM weather_latest w
JOIN keys USING (hotel_id, day_text)
