-- uses: broken_rules
SELECT symbol,
    count(DISTINCT rule) FILTER (severity = 'blocker') AS blockers,
    count(DISTINCT rule) FILTER (severity = 'warning') AS warnings,
    CASE WHEN blockers > 0 THEN 'blocked' WHEN warnings > 0 THEN 'approved_with_warnings'
        ELSE 'approved' END AS verdict
FROM (SELECT DISTINCT symbol FROM raw_bars) LEFT JOIN broken_rules USING (symbol)
GROUP BY symbol
