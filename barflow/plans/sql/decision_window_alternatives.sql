-- uses: m15_bars
SELECT symbol, window_start, count(*) AS decisions, avg(spread) AS spread_mean,
    avg(real_volume) AS volume_mean, avg(high - low) AS range_mean,
    quantile_cont(high - low, 0.95) AS range_p95, count(*) FILTER (step > 900) AS time_gap_bars
FROM (SELECT *, time - lag(time) OVER (PARTITION BY symbol ORDER BY time) AS step FROM m15_bars)
JOIN (VALUES ('09:30'), ('09:45'), ('10:00')) AS candidates (window_start)
    ON decision_time::TIME BETWEEN window_start::TIME AND '16:30'
GROUP BY ALL
