-- uses: series_rows
SELECT symbol, timeframe, name, market_time_start, market_time_end,
    count(*) FILTER (clock::TIME >= market_time_start::TIME
        AND coalesce(clock::TIME <= TRY_CAST(market_time_end AS TIME), true)) AS rows,
    printf('%.4f', "rows" / count(*) * 100)::DOUBLE AS rows_pct
FROM series_rows, (VALUES
    ('official_session', '09:00', '18:25'), ('opening_block', '09:00', '10:00'),
    ('decision_window', '10:00', '16:30'), ('stop_new_entries', '16:30', ''),
    ('flat_deadline', '17:00', ''), ('settlement_window', '17:00', '17:15')
) AS windows (name, market_time_start, market_time_end)
WHERE timeframe != 'D1' AND time IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
