-- uses: kept_bookings, hotels_latest, tie_order
SELECT *,
    list_extract(
        (FROM tie_order), list_position([*COLUMNS('stay_cnt')], greatest(*COLUMNS('stay_cnt')))
    ) AS most_popular
FROM (
    SELECT
        CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END
            AS level,
        country, city, count(DISTINCT hotel_id) AS hotel_cnt, sum(COLUMNS('_cnt$'))::BIGINT
    FROM kept_bookings
    LEFT JOIN hotels_latest USING (hotel_id)
    GROUP BY ROLLUP (country, city)
    HAVING count(*) > 0
)
