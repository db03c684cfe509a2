-- uses: bookings_typed, lenient_dates
SELECT
    b.*,
    arrival.parsed_date::DATE AS checkin_day,
    coalesce(arrival.form = 'plain', false) AS is_plain,
    (departure.parsed_date::DATE - checkin_day)::INTEGER AS stay_days,
    CASE
        WHEN stay_days < 2 THEN 1
        WHEN stay_days <= 7 THEN 2
        WHEN stay_days <= 14 THEN 3
        WHEN stay_days <= 30 THEN 4
        ELSE 0
    END AS stay_type,
    ['ERRONEOUS_DATA', 'SHORT_STAY', 'STANDARD_STAY', 'STANDARD_EXTENDED_STAY', 'LONG_STAY']
        [stay_type + 1] AS stay_label
FROM bookings_typed b
LEFT JOIN lenient_dates arrival ON arrival.date_text = b.checkin
LEFT JOIN lenient_dates departure ON departure.date_text = b.checkout
