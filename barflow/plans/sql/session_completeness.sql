-- uses: latest_bars
WITH spans AS (
    SELECT symbol, timeframe, width, min(clock::DATE) AS first_date, max(clock::DATE) AS last_date
    FROM latest_bars GROUP BY ALL
), slots AS (
    SELECT symbol, timeframe, market_date + to_minutes(slot) AS clock, true AS expected
    FROM (
        SELECT *, unnest(range(0, 1440, width)) AS slot
        FROM spans JOIN market_calendar ON market_date BETWEEN first_date AND last_date
    )
    WHERE open_minute < close_minute AND slot < close_minute AND slot + width > open_minute
)
SELECT symbol, timeframe, clock::DATE AS date, count(expected) AS expected_bars,
    count(time) FILTER (expected) AS present_bars, count(*) FILTER (time IS NULL) AS missing_bars,
    count(*) FILTER (expected IS NULL) AS unexpected_bars
FROM slots FULL JOIN latest_bars USING (symbol, timeframe, clock)
GROUP BY ALL
