-- uses: matched_bookings, bookings_quarantine
SELECT
    folder_year,
    count(*) AS total_cnt,
    count(reason) AS invalid_cnt,
    count(*) FILTER (reason IS NULL AND avg_tmp IS NULL) AS no_weather_cnt,
    count(*) FILTER (isnan(avg_tmp)) AS nan_cnt,
    count(*) FILTER (avg_tmp <= 0) AS cold_cnt,
    count(*) FILTER (is_kept) AS kept_cnt,
    kept_cnt / total_cnt AS kept_share
FROM (
    SELECT folder_year, avg_tmp, is_kept FROM matched_bookings
    UNION ALL BY NAME
    SELECT folder_year, reason FROM bookings_quarantine
)
GROUP BY folder_year
