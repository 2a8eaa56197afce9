-- uses: accepted_file_bars
WITH raw AS (
    SELECT symbol, timeframe, count(DISTINCT time) AS times,
        count(*) > times + (count(*) > count(time))::INT AS repeats,
        bool_or(high < low) AS inverted,
        printf('%.4f', count(*) FILTER (coalesce(real_volume, 0) = 0) / count(*) * 100)::DOUBLE
            AS silent_pct
    FROM file_rows GROUP BY symbol, timeframe
), processed AS (
    SELECT symbol, timeframe, count(*) AS kept,
        printf('%.4f', count(*) FILTER (clock::TIME BETWEEN '09:00' AND '18:25')
            / greatest(count(time), 1) * 100)::DOUBLE AS inside_pct
    FROM accepted_file_bars GROUP BY ALL
)
SELECT symbol,
    concat_ws(';',
        CASE WHEN bool_or(file_name IS NULL) THEN 'missing_raw' END,
        CASE WHEN bool_or(width <= 60 AND coalesce(inside_pct, 0) < 95) THEN 'session_misfit' END,
        CASE WHEN bool_or(missing_columns != '') THEN 'missing_raw_columns' END,
        CASE WHEN bool_or(inverted) THEN 'high_below_low' END) AS blocker_rules,
    concat_ws(';',
        CASE WHEN bool_or(repeats AND 'time' IN header) THEN 'duplicate_times' END,
        CASE WHEN bool_or(silent_pct > 20 AND 'real_volume' IN header) THEN 'zero_real_volume' END,
        CASE WHEN bool_or(kept IS NULL) THEN 'missing_processed' END,
        CASE WHEN bool_or(kept != times) THEN 'row_delta' END) AS warning_rules,
    CASE WHEN blocker_rules != '' THEN 'blocked'
        WHEN warning_rules != '' THEN 'approved_with_warnings' ELSE 'approved' END AS verdict
FROM (SELECT DISTINCT symbol, known.* FROM bar_files, timeframes AS known)
LEFT JOIN bar_files USING (symbol, timeframe)
LEFT JOIN raw USING (symbol, timeframe)
LEFT JOIN processed USING (symbol, timeframe)
GROUP BY symbol
