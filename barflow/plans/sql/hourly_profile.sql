-- uses: series_rows
SELECT symbol, timeframe, interpretation, hour(reading)::INT AS hour, count(*) AS rows,
    printf('%.4f', sum(spread) / count(spread))::DOUBLE AS spread_mean,
    printf('%.4f', quantile_cont(spread, 0.95))::DOUBLE AS spread_p95,
    printf('%.4f', sum(tick_volume) / count(tick_volume))::DOUBLE AS tick_volume_mean,
    printf('%.4f', count(*) FILTER (coalesce(real_volume, 0) = 0) / count(*) * 100)::DOUBLE
        AS real_volume_zero_pct
FROM (
    SELECT *, 'raw_clock' AS interpretation, clock AS reading FROM series_rows
    UNION ALL SELECT *, 'utc_to_market', audit_clock FROM series_rows
)
WHERE time IS NOT NULL GROUP BY ALL
