-- uses: kept_bookings, tie_order
WITH kinds AS (
    SELECT *,
        list_extract(
            (FROM tie_order), list_position([*COLUMNS('stay_cnt')], greatest(*COLUMNS('stay_cnt')))
        ) AS most_popular
    FROM (
        SELECT hotel_id, cnt_child > 0 AS is_family, sum(COLUMNS('_cnt$'))::BIGINT
        FROM kept_bookings
        GROUP BY ALL
    )
)
SELECT
    hotel_id,
    coalesce(max(all_cnt) FILTER (is_family), 0) AS family_cnt,
    coalesce(max(all_cnt) FILTER (NOT is_family), 0) AS other_cnt,
    family_cnt / (family_cnt + other_cnt) AS family_share,
    max(most_popular) FILTER (is_family) AS family_popular,
    max(most_popular) FILTER (NOT is_family) AS other_popular,
    family_popular <> other_popular AS differs
FROM kinds
GROUP BY hotel_id
