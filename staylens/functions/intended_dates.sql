-- uses: weather_parsed
-- The day that each check-in, booking time or reading's day stands for, also with slashes.
WITH texts AS (
    SELECT date_text, regexp_extract(
        replace(date_text, '/', '-'),
        '^[ \t]*([0-9]{1,4})-[ \t]*([0-9]{1,4})-[ \t]*([0-9]{1,4})(?:[^0-9]|$)',
        ['y', 'm', 'd']
    ) AS part
    FROM (
        SELECT unnest([srch_ci, date_time]) AS date_text FROM bookings
        UNION
        SELECT day_text FROM weather_parsed
    )
)
SELECT
    date_text,
    (make_date(try_cast(part.y AS INT), 1, 1) + to_months(try_cast(part.m AS INT) - 1))::DATE
        + (try_cast(part.d AS INT) - 1) AS day
FROM texts
WHERE year(day) BETWEEN 1 AND 9999
