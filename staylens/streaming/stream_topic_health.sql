-- uses: screened_hotels, screened_weather
SELECT
    source,
    make_timestamp(epoch_us(msg_time))::DATE AS sent_day,
    count(*) AS message_cnt,
    count(reason) AS rejected_cnt,
    count(DISTINCT hotel_id) FILTER (reason IS NULL) AS hotel_cnt
FROM (
    SELECT 'hotel' AS source, msg_time, hotel_id, reason FROM screened_hotels
    UNION ALL
    SELECT 'weather', msg_time, hotel_id, reason FROM screened_weather
)
GROUP BY ALL
