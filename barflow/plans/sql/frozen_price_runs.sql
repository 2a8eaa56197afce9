-- uses: sound_bars
SELECT symbol, timeframe, min(clock) AS first_datetime, max(clock) AS last_datetime,
    count(*) AS bars, close
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY time)
        - row_number() OVER (PARTITION BY symbol, timeframe, open, high, low, close ORDER BY time)
        AS island
    FROM sound_bars
)
GROUP BY symbol, timeframe, open, high, low, close, island HAVING count(*) >= 3
