-- uses: delivery_lines
SELECT
    file_path, folder_year, is_data,
    bool_or(role = 'header' AND line_text = 'id;date_time;user_id;channel;is_package;guest_note;'
        || 'srch_ci;srch_co;srch_adults_cnt;srch_children_cnt;hotel_id') AS header_ok,
    count(*) FILTER (role = 'blank') AS blank_lines,
    count(*) FILTER (role = 'booking') AS data_lines,
    count(*) FILTER (role = 'booking' AND NOT is_valid) AS invalid_lines
FROM delivery_lines
GROUP BY ALL
