-- uses: delivered_counts, hotels_latest, tie_order
-- The summary of the delivered files of 2016 as it reads back from CSV, without the run's time.
SELECT
    hotel_id,
    nullif(regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS hotel_name,
    c.* EXCLUDE (hotel_id),
    list_extract(
        (FROM tie_order), list_position([*COLUMNS('stay_cnt')], greatest(*COLUMNS('stay_cnt')))
    ) AS most_popular
FROM delivered_counts c
LEFT JOIN hotels_latest USING (hotel_id)
