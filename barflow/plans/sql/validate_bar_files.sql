-- uses: file_cells
SELECT file_name,
    CASE WHEN header IS NULL THEN 'ignored' WHEN missing_columns != '' THEN 'missing_columns'
        WHEN n > 0 THEN 'bad_time' ELSE 'accepted' END AS status,
    missing_columns, CASE WHEN header IS NOT NULL THEN coalesce(n, 0) END AS bad_time_rows,
    first_bad_line
FROM (SELECT DISTINCT file_name FROM bar_file_lines)
LEFT JOIN bar_files USING (file_name)
LEFT JOIN (
    SELECT file_name, count(*) AS n, min(line_no) AS first_bad_line
    FROM file_cells WHERE column_name = 'time' AND bad GROUP BY file_name
) USING (file_name)
