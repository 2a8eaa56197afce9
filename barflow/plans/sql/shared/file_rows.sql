-- The data lines of bar files, read leniently.
-- uses: file_cells
SELECT symbol, timeframe, line_no,
    max(whole) FILTER (column_name = 'time') AS time,
    max(number) FILTER (column_name = 'open') AS open,
    max(number) FILTER (column_name = 'high') AS high,
    max(number) FILTER (column_name = 'low') AS low,
    max(number) FILTER (column_name = 'close') AS close,
    max(whole) FILTER (column_name = 'tick_volume') AS tick_volume,
    max(whole) FILTER (column_name = 'spread') AS spread,
    max(whole) FILTER (column_name = 'real_volume') AS real_volume
FROM (SELECT *, TRY_CAST(trunc(number) AS BIGINT) AS whole FROM file_cells)
GROUP BY ALL
