WITH messages AS (
    SELECT 'hotel' AS source, * FROM hotel_messages
    UNION ALL
    SELECT 'weather' AS source, * FROM weather_messages
),
bounded AS (
    SELECT *,
        max(msg_partition) OVER (PARTITION BY source) AS last_partition,
        min(if(make_timestamp(epoch_us(msg_time)) >= '2017-01-01', msg_offset, NULL))
            OVER (PARTITION BY source, msg_partition) AS cut
    FROM messages
),
runs AS (
    SELECT
        source, msg_partition,
        if(msg_partition = last_partition OR msg_offset >= cut, 2, 1) AS run_no,
        count(*) AS message_cnt,
        min(msg_offset) AS first_offset,
        max(msg_offset) AS last_offset,
        coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
    FROM bounded
    GROUP BY ALL
)
SELECT *, run_no = min(run_no) OVER (PARTITION BY source, msg_partition) AS is_new_partition
FROM runs
