-- uses: common_spans, broken_rules
SELECT symbol, timeframe, time, clock AS datetime_market,
    open, high, low, close, tick_volume, spread, real_volume
FROM latest_bars JOIN common_spans USING (symbol)
WHERE timeframe IN ('M15', 'M5') AND clock BETWEEN common_start AND common_end
    AND symbol NOT IN (SELECT symbol FROM broken_rules WHERE severity = 'blocker')
