-- uses: series_rows
WITH counts AS (
    SELECT symbol, timeframe, CASE WHEN timeframe != 'D1' THEN greatest(count(time), 1) END AS n,
        count(*) FILTER (audit_clock::TIME BETWEEN '09:00' AND '18:25') AS utc_official,
        count(*) FILTER (clock::TIME BETWEEN '09:00' AND '18:25') AS raw_official,
        count(*) FILTER (audit_clock::TIME BETWEEN '10:00' AND '16:30') AS utc_decision,
        count(*) FILTER (clock::TIME BETWEEN '10:00' AND '16:30') AS raw_decision
    FROM series_rows GROUP BY symbol, timeframe
)
SELECT symbol, timeframe,
    printf('%.4f', utc_official / n * 100)::DOUBLE AS utc_market_official_pct,
    printf('%.4f', raw_official / n * 100)::DOUBLE AS raw_clock_official_pct,
    printf('%.4f', utc_decision / n * 100)::DOUBLE AS utc_market_decision_pct,
    printf('%.4f', raw_decision / n * 100)::DOUBLE AS raw_clock_decision_pct,
    CASE WHEN timeframe = 'D1' THEN 'raw_clock_daily'
        WHEN raw_clock_official_pct >= 95
            AND raw_clock_official_pct - utc_market_official_pct >= 15 THEN 'raw_clock'
        WHEN utc_market_official_pct >= 95
            AND utc_market_official_pct - raw_clock_official_pct >= 15 THEN 'utc_to_market'
        ELSE 'review' END AS recommended_time_interpretation
FROM counts
