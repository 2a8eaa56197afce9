-- uses: series_rows
SELECT symbol, timeframe, printf('%.4f', sum(spread) / count(spread))::DOUBLE AS spread_mean,
    printf('%.4f', quantile_cont(spread, 0.95))::DOUBLE AS spread_p95,
    max(spread)::DOUBLE AS spread_max, count(*) FILTER (spread < 0) AS spread_negative_rows
FROM series_rows GROUP BY ALL
