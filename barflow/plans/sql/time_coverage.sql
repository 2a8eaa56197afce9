-- uses: series_rows
SELECT symbol, timeframe, min(audit_clock) AS first_utc_to_market,
    max(audit_clock) AS last_utc_to_market, min(clock) AS first_raw_clock,
    max(clock) AS last_raw_clock, count(DISTINCT clock::DATE) AS unique_days_raw_clock
FROM series_rows GROUP BY ALL
