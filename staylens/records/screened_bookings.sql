-- Every booking with its integers read, and the reason if one cannot be.
SELECT
    *,
    list_transform([id, hotel_id, srch_children_cnt], lambda text: try_cast(regexp_extract(
        text, '^[\x00-\x20]*([+-]?[0-9]+)(?:\.[0-9]*)?[\x00-\x20]*$', 1
    ) AS BIGINT)) AS integers,
    integers[1] AS typed_id,
    integers[2] AS typed_hotel_id,
    try_cast(integers[3] AS INTEGER) AS cnt_child,
    CASE
        WHEN typed_hotel_id IS NULL THEN 'bad_hotel_id'
        WHEN typed_id IS NULL THEN 'bad_id'
        WHEN cnt_child IS NULL THEN 'bad_children'
    END AS reason
FROM bookings
