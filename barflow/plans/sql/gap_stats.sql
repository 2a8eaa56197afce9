-- uses: series_rows
SELECT symbol, timeframe, count(*) FILTER (step > width) AS gap_rows,
    printf('%.4f', gap_rows / greatest(count(time), 1) * 100)::DOUBLE AS gap_rows_pct,
    printf('%.4f', max(step))::DOUBLE AS max_minutes_since_prev
FROM (
    SELECT *, (time - lag(time) OVER (PARTITION BY symbol, timeframe ORDER BY time)) / 60 AS step
    FROM series_rows
)
GROUP BY symbol, timeframe
