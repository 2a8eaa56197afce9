-- Every timed bar of a known timeframe in the feed, with NaN as null.
-- uses: timeframes
SELECT symbol, timeframe, bar.time AS time,
    if(isnan(bar.open), NULL, bar.open) AS open, if(isnan(bar.high), NULL, bar.high) AS high,
    if(isnan(bar.low), NULL, bar.low) AS low, if(isnan(bar.close), NULL, bar.close) AS close,
    bar.tick_volume AS tick_volume, bar.spread AS spread, bar.real_volume AS real_volume,
    batch_id, place
FROM (SELECT *, unnest(rates) AS bar, generate_subscripts(rates, 1) AS place FROM rate_batches)
JOIN timeframes USING (timeframe)
WHERE bar.time IS NOT NULL
