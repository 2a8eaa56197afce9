-- One row per data line and raw column, with the cell's text and what it holds.
-- uses: bar_files
SELECT file_name, symbol, timeframe, line_no, column_name,
    string_split(line, ',')[list_position(header, column_name)] AS text,
    coalesce(trim(text, ' '), '') IN ('', 'NaN') AS missing,
    NOT missing AND NOT regexp_full_match(trim(text, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AS bad,
    CASE WHEN NOT bad AND isfinite(TRY_CAST(text AS DOUBLE)) THEN text::DOUBLE END AS number
FROM (
    SELECT *, unnest(required) AS column_name FROM bar_file_lines JOIN bar_files USING (file_name)
    WHERE line_no > header_line AND line != ''
)
