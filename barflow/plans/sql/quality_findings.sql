-- uses: broken_rules
SELECT symbol, rule, severity, string_agg(timeframe, ';' ORDER BY width DESC) AS timeframes
FROM broken_rules GROUP BY ALL
