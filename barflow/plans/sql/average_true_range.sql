-- uses: sound_bars
WITH ranges AS (
    SELECT symbol, timeframe, time, greatest(
        high - low, abs(high - lag(close) OVER series), abs(low - lag(close) OVER series)
    ) AS true_range
    FROM sound_bars WINDOW series AS (PARTITION BY symbol, timeframe ORDER BY time)
)
SELECT symbol, timeframe, time, true_range,
    CASE WHEN len(history) >= 14 THEN list_reduce(
        list_prepend(list_avg(history[:14]), history[15:]),
        lambda average, latest: (13 * average + latest) / 14
    ) END AS atr
FROM (
    SELECT *, list(true_range) OVER (PARTITION BY symbol, timeframe ORDER BY time) AS history
    FROM ranges
)
