-- uses: file_cells
SELECT file_name, column_name, count(line_no) AS cells, count(*) FILTER (missing) AS missing_cells,
    count(*) FILTER (bad) AS bad_cells, min(line_no) FILTER (bad) AS first_bad_line,
    arg_min(text, line_no) FILTER (bad) AS first_bad_text
FROM (SELECT file_name, unnest(list_intersect(required, header)) AS column_name FROM bar_files)
LEFT JOIN file_cells USING (file_name, column_name)
GROUP BY ALL
