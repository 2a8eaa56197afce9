-- uses: file_rows, timeframes
SELECT symbol, timeframe, symbol || '_' || timeframe || '.csv' AS raw_file,
    file_name IS NOT NULL AS raw_exists, file_size_bytes, coalesce(n, 0) AS rows, missing_columns,
    CASE WHEN raw_exists THEN
        coalesce(array_to_string([name FOR name IN header IF name NOT IN required], ';'), '')
    END AS extra_columns
FROM (SELECT DISTINCT symbol, known.timeframe FROM bar_files, timeframes AS known)
LEFT JOIN bar_files USING (symbol, timeframe)
LEFT JOIN (SELECT symbol, timeframe, count(*) AS n FROM file_rows GROUP BY ALL)
    USING (symbol, timeframe)
