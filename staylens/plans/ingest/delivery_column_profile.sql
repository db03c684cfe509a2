-- uses: delivery_lines, delivery_headers
WITH years AS (
    SELECT folder_year, count(DISTINCT file_path) AS all_files
    FROM delivery_lines
    WHERE is_data
    GROUP BY ALL
)
SELECT
    h.folder_year, column_name,
    count(DISTINCT h.file_path) AS file_cnt,
    max(all_files) - count(DISTINCT h.file_path) AS absent_file_cnt,
    min(ordinal) AS min_ordinal,
    max(ordinal) AS max_ordinal,
    count(l.role) AS row_cnt,
    count(l.role) - count(l.fields[ordinal]) AS null_cnt,
    max(strlen(l.fields[ordinal]))::INTEGER AS max_bytes
FROM delivery_headers h
JOIN years ON years.folder_year = h.folder_year
LEFT JOIN (FROM delivery_lines WHERE role = 'booking') l ON l.file_path = h.file_path
GROUP BY h.folder_year, column_name
