-- uses: latest_bars
SELECT symbol, timeframe, date_trunc('month', clock)::DATE AS month, count(*) AS bars,
    count(*) FILTER (usable) AS usable_bars,
    count(*) FILTER (tick_volume > 0 AND (real_volume IS NULL OR real_volume <= 0)) AS silent_bars,
    count(*) FILTER (usable AND real_volume < tick_volume) AS below_ticks_bars,
    median(real_volume / nullif(tick_volume, 0)) FILTER (usable) AS median_ratio,
    CASE WHEN count(DISTINCT tick_volume) FILTER (usable) > 1
        AND count(DISTINCT real_volume) FILTER (usable) > 1
        THEN corr(real_volume, tick_volume) FILTER (usable) END AS correlation
FROM (SELECT *, tick_volume > 0 AND real_volume > 0 AS usable FROM latest_bars)
GROUP BY ALL
