-- uses: kept_bookings, tie_order
WITH counted_once AS (
    SELECT *, count(*) OVER booking - 1 AS repeats
    FROM kept_bookings
    WINDOW booking AS (PARTITION BY id, hotel_id, checkin, checkout, cnt_child)
    QUALIFY row_number() OVER (booking ORDER BY folder_year) = 1
),
counts AS (
    SELECT folder_year, hotel_id, sum(COLUMNS('_cnt$'))::BIGINT, sum(repeats)::BIGINT AS repeat_cnt
    FROM counted_once
    GROUP BY ALL
)
SELECT
    * EXCLUDE (repeat_cnt),
    list_extract(
        (FROM tie_order), list_position([*COLUMNS('stay_cnt')], greatest(*COLUMNS('stay_cnt')))
    ) AS most_popular,
    repeat_cnt
FROM counts
