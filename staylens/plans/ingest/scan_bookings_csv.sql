-- uses: delivery_lines
SELECT
    file_path, fields[1] AS id, fields[2] AS date_time, fields[3] AS user_id, fields[4] AS channel,
    fields[5] AS is_package, fields[6] AS guest_note, fields[7] AS srch_ci, fields[8] AS srch_co,
    fields[9] AS srch_adults_cnt, fields[10] AS srch_children_cnt, fields[11] AS hotel_id
FROM delivery_lines
WHERE is_data AND folder_year = 2016 AND role = 'booking'
