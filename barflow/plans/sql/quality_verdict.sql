-- uses: broken_rules
WITH fired AS (
    SELECT DISTINCT symbol, rule, severity = 'blocker' AS blocks, list_position([
        'missing_raw', 'session_misfit', 'high_below_low',
        'duplicate_times', 'zero_real_volume', 'missing_processed', 'row_delta'
    ], rule) AS place
    FROM broken_rules
)
SELECT symbol, count(*) FILTER (blocks) AS blockers, count(*) FILTER (NOT blocks) AS warnings,
    coalesce(string_agg(rule, ';' ORDER BY place) FILTER (blocks), '') AS blocker_rules,
    coalesce(string_agg(rule, ';' ORDER BY place) FILTER (NOT blocks), '') AS warning_rules,
    CASE WHEN blockers > 0 THEN 'blocked' WHEN warnings > 0 THEN 'approved_with_warnings'
        ELSE 'approved' END AS verdict
FROM (SELECT DISTINCT symbol FROM raw_bars) LEFT JOIN fired USING (symbol)
GROUP BY symbol
