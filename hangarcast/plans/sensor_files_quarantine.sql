SELECT file_name, file_fault AS reason, NULL::VARCHAR AS raw_line
FROM checked_files
WHERE file_fault IS NOT NULL
UNION ALL
SELECT file_name,
    CASE WHEN NOT fits_header THEN 'field_count'
        WHEN read_at IS NULL THEN 'bad_date'
        WHEN value_text <> '' AND sensor_value IS NULL THEN 'bad_value' END AS reason,
    raw_line
FROM file_lines
WHERE reason IS NOT NULL
