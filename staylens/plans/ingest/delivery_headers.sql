-- uses: delivery_lines
-- Every name in the header of every data file, with its first place and its number of places.
SELECT
    file_path, folder_year,
    translate(field, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS column_name,
    min(place)::INTEGER AS ordinal,
    count(*) AS use_cnt
FROM (
    SELECT file_path, folder_year, unnest(fields) AS field, unnest(range(len(fields))) + 1 AS place
    FROM delivery_lines
    WHERE is_data AND role = 'header'
)
WHERE field IS NOT NULL
GROUP BY ALL
