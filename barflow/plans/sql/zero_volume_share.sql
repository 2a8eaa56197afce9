-- uses: series_rows
SELECT symbol, timeframe, count(*) AS rows,
    printf('%.4f', count(*) FILTER (coalesce(real_volume, 0) = 0) / count(*) * 100)::DOUBLE
        AS real_volume_zero_pct,
    printf('%.4f', count(*) FILTER (coalesce(tick_volume, 0) = 0) / count(*) * 100)::DOUBLE
        AS tick_volume_zero_pct
FROM series_rows GROUP BY ALL
