-- uses: latest_bars
WITH rolled AS (
    SELECT symbol, coarse.timeframe, fine.time - fine.time % (coarse.width * 60) AS time,
        [first(open ORDER BY fine.time), max(high), min(low), last(close ORDER BY fine.time)]
            AS rolled_prices,
        [sum(tick_volume), sum(real_volume)] AS rolled_volumes
    FROM latest_bars AS fine JOIN timeframes AS coarse ON coarse.width > fine.width
    WHERE fine.timeframe = 'M5' GROUP BY 1, 2, 3
), delivered AS (
    SELECT symbol, timeframe, time, [open, high, low, close] AS prices,
        [tick_volume, real_volume] AS volumes
    FROM latest_bars WHERE timeframe != 'M5'
), pairs AS (
    SELECT *, time >= first_time AS counted,
        counted AND prices IS NOT NULL AND rolled_prices IS NOT NULL AS matched
    FROM rolled FULL JOIN delivered USING (symbol, timeframe, time)
    JOIN (
        SELECT symbol, min(time) AS first_time FROM latest_bars WHERE timeframe = 'M5' GROUP BY ALL
    ) USING (symbol)
)
SELECT symbol, timeframe, count(*) FILTER (matched) AS compared,
    count(*) FILTER (matched AND prices IS DISTINCT FROM rolled_prices) AS price_mismatches,
    count(*) FILTER (matched AND volumes IS DISTINCT FROM rolled_volumes) AS volume_mismatches,
    count(*) FILTER (counted AND prices IS NULL) AS only_rolled,
    count(*) FILTER (counted AND rolled_prices IS NULL) AS only_delivered
FROM pairs GROUP BY ALL
