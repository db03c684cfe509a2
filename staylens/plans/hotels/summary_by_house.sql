-- uses: kept_bookings, hotel_duplicate_clusters, hotels_latest, tie_order
WITH counts AS (
    SELECT
        coalesce(cluster_id, hotel_id) AS house_id,
        count(DISTINCT hotel_id) AS listing_cnt,
        sum(COLUMNS('_cnt$'))::BIGINT
    FROM kept_bookings
    LEFT JOIN hotel_duplicate_clusters USING (hotel_id)
    WHERE folder_year = 2016
    GROUP BY house_id
)
SELECT
    house_id, name AS hotel_name, counts.* EXCLUDE (house_id),
    list_extract(
        (FROM tie_order), list_position([*COLUMNS('stay_cnt')], greatest(*COLUMNS('stay_cnt')))
    ) AS most_popular
FROM counts
LEFT JOIN hotels_latest ON hotel_id = house_id
