-- uses: delivery_lines, delivery_headers, weather_latest, hotels_latest, tie_order
WITH layouts AS (
    SELECT file_path, list(ordinal ORDER BY column_name) AS places
    FROM delivery_headers
    WHERE column_name IN ('hotel_id', 'id', 'srch_children_cnt', 'srch_ci', 'srch_co')
        AND use_cnt = 1
    GROUP BY file_path
    HAVING count(*) = 5
),
delivered AS (
    SELECT
        folder_year, integers[places[1]] AS hotel_id, integers[places[2]] AS id,
        try_cast(integers[places[3]] AS INTEGER) AS cnt_child,
        fields[places[4]] AS checkin, fields[places[5]] AS checkout
    FROM delivery_lines
    JOIN layouts USING (file_path)
    WHERE role = 'booking'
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
    FROM delivered b
    JOIN weather_latest w ON w.hotel_id = b.hotel_id AND w.day_text = b.checkin
    WHERE id IS NOT NULL AND cnt_child IS NOT NULL AND avg_tmp > 0 AND NOT isnan(avg_tmp)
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
        count(*) FILTER (stay_days BETWEEN 15 AND 30) AS long_stay_cnt
    FROM kept
    GROUP BY ALL
)
SELECT
    folder_year, hotel_id, name AS hotel_name, c.* EXCLUDE (folder_year, hotel_id),
    list_extract(
        (FROM tie_order), list_position([*COLUMNS('stay_cnt')], greatest(*COLUMNS('stay_cnt')))
    ) AS most_popular
FROM counts c
LEFT JOIN hotels_latest USING (hotel_id)
