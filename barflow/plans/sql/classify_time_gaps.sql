-- uses: stepped_bars
SELECT symbol, timeframe, time, prev_time, minutes_since_prev, missed_sessions,
    CASE WHEN clock::DATE = prev_clock::DATE THEN 'intraday_hole'
        WHEN missed_sessions > 0 THEN 'missing_sessions'
        WHEN clock::DATE = prev_clock::DATE + 1 THEN 'overnight'
        ELSE 'market_closed' END AS gap_kind,
    gap_kind IN ('intraday_hole', 'missing_sessions') AS suspicious
FROM (
    SELECT *, (
        SELECT count(*) FROM market_calendar
        WHERE open_minute IS NOT NULL AND close_minute IS NOT NULL
            AND market_date > prev_clock::DATE AND market_date < clock::DATE
    ) AS missed_sessions
    FROM stepped_bars WHERE minutes_since_prev > width
)
