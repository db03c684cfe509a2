-- uses: delivery_lines, weather_latest
WITH delivered AS (
    SELECT *, fields[7] AS checkin, fields[8] AS checkout, list_transform(
        list_transform([checkin, checkout], lambda text: regexp_extract(
            text,
            '^[ \t]*([0-9]{1,4})-[ \t]*([0-9]{1,4})-[ \t]*([0-9]{1,4})(?:[^0-9]|$)',
            ['y', 'm', 'd']
        )),
        lambda part: (
            make_date(try_cast(part.y AS INT), 1, 1) + to_months(try_cast(part.m AS INT) - 1)
        )::DATE + (try_cast(part.d AS INTEGER) - 1)
    ) AS days
    FROM delivery_lines
    WHERE is_data AND role = 'booking' AND is_valid
)
SELECT
    file_path, folder_year, id, d.hotel_id, checkin, checkout, avg_tmp,
    CASE
        WHEN year(list_min(days)) < 1 OR year(list_max(days)) > 9999 THEN 0
        WHEN days[2] - days[1] < 2 THEN 1
        WHEN days[2] - days[1] <= 7 THEN 2
        WHEN days[2] - days[1] <= 14 THEN 3
        WHEN days[2] - days[1] <= 30 THEN 4
        ELSE 0
    END AS stay_type,
    cnt_child
FROM delivered d
JOIN weather_latest w ON w.hotel_id = d.hotel_id AND w.day_text = d.checkin
WHERE avg_tmp > 0 AND NOT isnan(avg_tmp)
