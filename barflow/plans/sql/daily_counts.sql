-- uses: series_rows
SELECT symbol, timeframe, clock::DATE AS date, count(*) AS rows
FROM series_rows WHERE time IS NOT NULL GROUP BY ALL
