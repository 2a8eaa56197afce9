-- uses: sound_bars
SELECT symbol, timeframe, time, close,
    list_reduce(history, lambda average, latest: average + 2 / 10 * (latest - average)) AS ema_fast,
    list_reduce(history, lambda average, latest: average + 2 / 22 * (latest - average)) AS ema_slow,
    ema_fast / ema_slow AS trend_ratio
FROM (
    SELECT *, list(close) OVER (PARTITION BY symbol, timeframe ORDER BY time) AS history
    FROM sound_bars WHERE timeframe IN ('H1', 'M15')
)
