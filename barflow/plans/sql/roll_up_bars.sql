-- uses: latest_bars
SELECT symbol, coarse.timeframe, fine.time - fine.time % (coarse.width * 60) AS time,
    first(open ORDER BY fine.time) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY fine.time) AS close, sum(tick_volume)::BIGINT AS tick_volume,
    min(spread) AS spread, sum(real_volume)::BIGINT AS real_volume, count(*) AS source_bars
FROM latest_bars AS fine JOIN timeframes AS coarse ON coarse.width > fine.width
WHERE fine.timeframe = 'M5'
GROUP BY 1, 2, 3
