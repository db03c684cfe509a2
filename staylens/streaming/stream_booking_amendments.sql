-- uses: weather_latest, tie_order
WITH typed AS (
    SELECT *, list_transform([id, hotel_id, srch_children_cnt], lambda text: try_cast(regexp_extract(
        text, '^[\x00-\x20]*([+-]?[0-9]+)(?:\.[0-9]*)?[\x00-\x20]*$', 1
    ) AS BIGINT)) AS integers
    FROM booking_feed
),
versions AS (
    SELECT
        integers[1] AS id, integers[2] AS hotel_id, try_cast(integers[3] AS INTEGER) AS cnt_child,
        folder_year, nullif(srch_ci, '') AS checkin, srch_co AS checkout, received_at, arrival_no
    FROM typed
),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY id) - 1 AS other_versions
    FROM versions
    WHERE id IS NOT NULL AND hotel_id IS NOT NULL AND cnt_child IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, arrival_no DESC) = 1
),
kept AS (
    SELECT b.*, list_transform(
        list_transform([checkin, checkout], lambda text: regexp_extract(
            text,
            '^[ \t]*([0-9]{1,4})-[ \t]*([0-9]{1,4})-[ \t]*([0-9]{1,4})(?:[^0-9]|$)',
            ['y', 'm', 'd']
        )),
        lambda part: (
            make_date(try_cast(part.y AS INT), 1, 1) + to_months(try_cast(part.m AS INT) - 1)
        )::DATE + (try_cast(part.d AS INTEGER) - 1)
    ) AS days,
    if(year(list_min(days)) >= 1 AND year(list_max(days)) <= 9999, days[2] - days[1], NULL)
        AS stay_days
    FROM latest b
    JOIN weather_latest w ON w.hotel_id = b.hotel_id AND w.day_text = b.checkin
    WHERE avg_tmp > 0 AND NOT isnan(avg_tmp)
),
counts AS (
    SELECT
        folder_year, hotel_id,
        count(*) AS all_cnt,
        count(*) FILTER (cnt_child > 0) AS child_cnt,
        count(*) FILTER (stay_days < 2) AS short_stay_cnt,
        count(*) FILTER (coalesce(stay_days > 30, true)) AS erroneous_stay_cnt,
        count(*) FILTER (stay_days BETWEEN 2 AND 7) AS stand_stay_cnt,
        count(*) FILTER (stay_days BETWEEN 8 AND 14) AS stand_extended_stay_cnt,
        count(*) FILTER (stay_days BETWEEN 15 AND 30) AS long_stay_cnt,
        sum(other_versions)::BIGINT AS superseded_cnt
    FROM kept
    GROUP BY ALL
)
SELECT
    * EXCLUDE (superseded_cnt),
    list_extract(
        (FROM tie_order), list_position([*COLUMNS('stay_cnt')], greatest(*COLUMNS('stay_cnt')))
    ) AS most_popular,
    superseded_cnt
FROM counts
