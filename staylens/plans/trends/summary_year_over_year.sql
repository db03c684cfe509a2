-- uses: summary_backfill_years
SELECT
    hotel_id,
    coalesce(o.hotel_name, n.hotel_name) AS hotel_name,
    coalesce(o.all_cnt, 0) AS old_cnt,
    coalesce(n.all_cnt, 0) AS new_cnt,
    (new_cnt - old_cnt) / o.all_cnt AS growth,
    o.most_popular AS old_popular,
    n.most_popular AS new_popular,
    CASE
        WHEN old_cnt = 0 THEN 'new'
        WHEN new_cnt = 0 THEN 'gone'
        WHEN old_popular <> new_popular THEN 'class_changed'
        ELSE 'same_class'
    END AS status
FROM (FROM summary_backfill_years WHERE folder_year = 2016) o
FULL JOIN (FROM summary_backfill_years WHERE folder_year = 2017) n USING (hotel_id)
