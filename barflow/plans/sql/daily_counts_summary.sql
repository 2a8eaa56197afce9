-- uses: series_rows
SELECT symbol, timeframe, count(*) AS days, min(n) AS min_rows_per_day,
    median(n) AS median_rows_per_day, max(n) AS max_rows_per_day
FROM (
    SELECT symbol, timeframe, clock::DATE, count(*) AS n
    FROM series_rows WHERE time IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
