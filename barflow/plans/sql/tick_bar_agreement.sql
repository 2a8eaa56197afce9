-- uses: tick_bars, m5_bars
SELECT symbol, make_timestamp(time * 1000000)::DATE AS date, count(*) AS traded_intervals,
    count(*) - count(stored.high) AS without_sound_bar,
    count(*) FILTER (traded.high > stored.high OR traded.low < stored.low) AS traded_outside_bar,
    count(*) FILTER (traded.tick_volume > stored.tick_volume) AS undercounted_bars,
    sum(traded.tick_volume) FILTER (stored.tick_volume > 0)
        / sum(stored.tick_volume) FILTER (stored.tick_volume > 0) AS captured_share
FROM (FROM tick_bars WHERE timeframe = 'M5') AS traded
LEFT JOIN m5_bars AS stored USING (symbol, time)
GROUP BY 1, 2
