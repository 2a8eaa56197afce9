-- uses: stepped_bars
SELECT symbol, timeframe, hour(clock)::INT AS hour, count(*) AS bars, max(spread) AS spread_max,
    sum(real_volume)::BIGINT AS real_volume,
    count(*) FILTER (minutes_since_prev > width) AS time_gap_bars,
    avg(abs(open - prev_close)) AS gap_abs_mean, max(abs(open - prev_close)) AS gap_abs_max
FROM stepped_bars GROUP BY ALL
