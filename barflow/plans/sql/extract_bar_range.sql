-- uses: series_rows
SELECT symbol, timeframe, time, clock AS datetime_market,
    open, high, low, close, tick_volume, spread, real_volume
FROM series_rows
WHERE symbol = 'ZIDX$N' AND timeframe = 'M5'
    AND clock BETWEEN '2021-10-20 12:00:00' AND '2025-10-20 12:00:00'
QUALIFY row_number() OVER (PARTITION BY time ORDER BY ingest_seq) = 1
