-- The last line per time of every file that strict preprocessing accepts.
-- uses: file_rows, timeframes
SELECT file_rows.*, width, make_timestamp(time * 1000000) AS clock
FROM file_rows JOIN bar_files USING (symbol, timeframe) JOIN timeframes USING (timeframe)
WHERE missing_columns = ''
    AND file_name NOT IN (SELECT file_name FROM file_cells WHERE column_name = 'time' AND bad)
QUALIFY row_number() OVER (PARTITION BY file_name, time ORDER BY line_no DESC) = 1
