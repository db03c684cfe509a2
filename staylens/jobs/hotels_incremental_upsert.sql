-- uses: screened_hotels, hotels_latest
WITH loads AS (
    SELECT
        hotel_id,
        bool_or(NOT is_second) AS in_first,
        bool_or(is_second) AS in_second,
        arg_max(is_second, (msg_partition, msg_offset)) AS second_wins
    FROM (
        SELECT *, epoch_us(msg_time) >= epoch_us(TIMESTAMP '2017-01-01') AS is_second
        FROM screened_hotels
        WHERE reason IS NULL
    )
    GROUP BY hotel_id
)
SELECT h.*, CASE
    WHEN NOT in_first THEN 'inserted'
    WHEN second_wins THEN 'updated'
    WHEN in_second THEN 'stale'
    ELSE 'untouched'
END AS change
FROM hotels_latest h
JOIN loads USING (hotel_id)
