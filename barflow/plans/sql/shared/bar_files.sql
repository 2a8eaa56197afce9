-- Files named SYMBOL_TIMEFRAME.csv, with their headers.
SELECT file_name,
    regexp_extract(file_name, '(.+)_(.+)\.csv', 1) AS symbol,
    regexp_extract(file_name, '(.+)_(.+)\.csv', 2) AS timeframe,
    header_line, header, file_size_bytes, required,
    coalesce(array_to_string([name FOR name IN required IF name NOT IN header], ';'), '')
        AS missing_columns
FROM (
    SELECT file_name, min(line_no) AS header_line,
        string_split(arg_min(line, line_no), ',') AS header,
        sum(strlen(line) + 1)::BIGINT AS file_size_bytes,
        ['time', 'open', 'high', 'low', 'close', 'tick_volume', 'spread', 'real_volume'] AS required
    FROM bar_file_lines
    WHERE regexp_full_match(file_name, '.+_(D1|H4|H1|M30|M15|M5)\.csv')
    GROUP BY file_name
)
