-- uses: latest_bars
SELECT symbol, timeframe, date_diff('minute', audit_clock, clock)::INT AS offset_minutes,
    count(*) AS bars, count(*) FILTER (clock::DATE != audit_clock::DATE) AS date_shift_bars,
    min(clock) AS first_datetime, max(clock) AS last_datetime
FROM latest_bars GROUP BY ALL
