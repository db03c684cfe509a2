-- uses: hotels_latest, nearby_hotels, kept_bookings, tie_order
WITH RECURSIVE reached AS (
    SELECT hotel_id, hotel_id AS origin
    FROM hotels_latest
    WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
    UNION
    SELECT other_id, origin
    FROM reached JOIN nearby_hotels USING (hotel_id)
    WHERE distance_km <= 0.5 AND origin < other_id
),
totals AS (
    SELECT district_id, count(DISTINCT hotel_id) AS hotel_cnt, sum(COLUMNS('_cnt$'))::BIGINT
    FROM (SELECT hotel_id, min(origin) AS district_id FROM reached GROUP BY hotel_id)
    LEFT JOIN kept_bookings USING (hotel_id)
    GROUP BY district_id
)
SELECT
    district_id, hotel_cnt, coalesce(all_cnt, 0) AS all_cnt, coalesce(child_cnt, 0) AS child_cnt,
    if(all_cnt > 0, list_extract(
        (FROM tie_order), list_position([*COLUMNS('stay_cnt')], greatest(*COLUMNS('stay_cnt')))
    ), NULL) AS most_popular
FROM totals
