-- uses: unstamped_summary, delivered_counts, hotels_latest, tie_order
WITH merged AS (
    SELECT hotel_id, sum(COLUMNS('_cnt$'))::BIGINT
    FROM (
        SELECT *, 0 AS added_cnt FROM unstamped_summary
        UNION ALL BY NAME
        SELECT *, all_cnt AS added_cnt FROM delivered_counts
    )
    GROUP BY hotel_id
)
SELECT
    hotel_id, name AS hotel_name, m.* EXCLUDE (hotel_id, added_cnt),
    list_extract(
        (FROM tie_order), list_position([*COLUMNS('stay_cnt')], greatest(*COLUMNS('stay_cnt')))
    ) AS most_popular,
    added_cnt
FROM merged m
LEFT JOIN hotels_latest USING (hotel_id)
