-- The last loaded version of every timed bar.
-- uses: series_rows
SELECT * FROM series_rows WHERE time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, time ORDER BY ingest_seq DESC) = 1
