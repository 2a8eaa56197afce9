-- uses: timeframes
SELECT symbol, timeframe, epoch_us(ts) // (width * 60000000::BIGINT) * width * 60 AS time,
    first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY ts, seq) AS close, count(*) AS tick_volume, min(spread) AS spread,
    sum(coalesce(volume, 0))::BIGINT AS real_volume
FROM (SELECT DISTINCT * FROM ticks WHERE ts IS NOT NULL AND price > 0 AND NOT isnan(price)),
    timeframes
GROUP BY 1, 2, 3
