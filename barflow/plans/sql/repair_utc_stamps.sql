-- uses: series_rows
WITH fits AS (
    SELECT symbol,
        printf('%.4f', count(*) FILTER (clock::TIME BETWEEN '09:00' AND '18:25')
            / count(*) * 100)::DOUBLE AS raw,
        printf('%.4f', count(*) FILTER (audit_clock::TIME BETWEEN '09:00' AND '18:25')
            / count(*) * 100)::DOUBLE AS utc
    FROM series_rows WHERE timeframe = 'M15' AND time IS NOT NULL GROUP BY symbol
)
SELECT ingest_seq, symbol, timeframe, series_rows.time AS original_time,
    epoch(audit_clock)::BIGINT AS time, audit_clock AS datetime_market
FROM series_rows JOIN fits USING (symbol)
WHERE clock IS NOT NULL AND utc >= 95 AND utc - raw >= 15
