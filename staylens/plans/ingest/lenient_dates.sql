WITH texts AS (
    SELECT date_text, count(*) AS use_cnt, regexp_extract(
        date_text,
        '^[ \t]*([0-9]{1,4})-[ \t]*([0-9]{1,4})-[ \t]*([0-9]{1,4})(?:[^0-9]|$)',
        ['y', 'm', 'd']
    ) AS part
    FROM (SELECT unnest([srch_ci, srch_co]) AS date_text FROM bookings)
    WHERE date_text <> ''
    GROUP BY date_text
),
days AS (
    SELECT *,
        (make_date(try_cast(part.y AS INT), 1, 1) + to_months(try_cast(part.m AS INT) - 1))::DATE
        + (try_cast(part.d AS INTEGER) - 1) AS day
    FROM texts
)
SELECT
    date_text, use_cnt,
    if(year(day) BETWEEN 1 AND 9999, day::VARCHAR, NULL) AS parsed_date,
    CASE
        WHEN parsed_date IS NULL THEN 'unparseable'
        WHEN parsed_date = date_text THEN 'plain'
        ELSE 'lenient'
    END AS form
FROM days
