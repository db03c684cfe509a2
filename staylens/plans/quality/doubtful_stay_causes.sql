-- uses: kept_bookings
SELECT
    hotel_id,
    count(*) AS all_cnt,
    count(*) FILTER (checkout IS NULL) AS no_checkout_cnt,
    count(*) FILTER (checkout IS NOT NULL AND stay_days IS NULL) AS unparseable_cnt,
    count(*) FILTER (stay_days > 30) AS too_long_cnt,
    count(*) FILTER (stay_days = 0) AS zero_cnt,
    count(*) FILTER (stay_days < 0) AS negative_cnt
FROM kept_bookings
GROUP BY hotel_id
HAVING no_checkout_cnt + unparseable_cnt + too_long_cnt + zero_cnt + negative_cnt > 0
