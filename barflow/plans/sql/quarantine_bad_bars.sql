-- uses: timeframes
SELECT ingest_seq, symbol, timeframe, time, concat_ws(';',
    CASE WHEN kind IS NULL THEN 'unknown_symbol' END,
    CASE WHEN width IS NULL THEN 'unknown_timeframe' END,
    CASE WHEN time IS NULL THEN 'missing_time' END,
    CASE WHEN time % (width * 60) != 0 THEN 'misaligned_time' END,
    CASE WHEN open + high + low + close IS NULL THEN 'missing_price' END,
    CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price' END,
    CASE WHEN high < low THEN 'high_below_low' END,
    CASE WHEN high < open OR high < close THEN 'high_below_body' END,
    CASE WHEN low > open OR low > close THEN 'low_above_body' END,
    CASE WHEN list_max([abs(price - round(price / tick_size) * tick_size)
        FOR price IN [open, high, low, close]]) > 0.001 THEN 'off_tick_price' END,
    CASE WHEN spread < 0 THEN 'negative_spread' END,
    CASE WHEN tick_volume < 0 OR real_volume < 0 THEN 'negative_volume' END) AS reasons
FROM (
    SELECT * REPLACE (
        if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
        if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close
    ) FROM raw_bars
) LEFT JOIN instruments USING (symbol) LEFT JOIN timeframes USING (timeframe)
WHERE reasons != ''
