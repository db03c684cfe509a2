-- uses: message_fields
SELECT
    source, msg_partition,
    count(*) AS message_cnt,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - message_cnt AS skipped_offsets,
    count(*) FILTER (value_bytes IS NULL) AS null_value_cnt,
    count(*) FILTER (msg_time < time_before) AS out_of_order_cnt
FROM (
    SELECT *,
        lag(msg_time) OVER (PARTITION BY source, msg_partition ORDER BY msg_offset) AS time_before
    FROM message_fields
)
GROUP BY source, msg_partition
