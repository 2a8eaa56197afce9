-- uses: merged_bars, processed_bars
WITH rebuilt AS (
    SELECT symbol, timeframe, time, action,
        (time - lag(time) OVER series) / 60 AS minutes_since_prev,
        coalesce(minutes_since_prev > width, false) AS has_time_gap,
        coalesce(time // 86400 != lag(time // 86400) OVER series, true) AS is_session_start,
        open - lag(close) OVER series AS gap_points,
        gap_points / nullif(lag(close) OVER series, 0) AS gap_pct
    FROM merged_bars JOIN timeframes USING (timeframe)
    WINDOW series AS (PARTITION BY symbol, timeframe ORDER BY time)
)
SELECT now.symbol, now.timeframe, now.time,
    CASE action WHEN 'inserted' THEN 'inserted' WHEN 'updated' THEN 'revised' ELSE 'neighbour' END
        AS change,
    now.minutes_since_prev, now.has_time_gap, now.is_session_start, now.gap_points, now.gap_pct
FROM rebuilt AS now LEFT JOIN processed_bars AS was USING (symbol, timeframe, time)
WHERE action != 'unchanged'
    OR (now.minutes_since_prev, now.has_time_gap, now.is_session_start, now.gap_points, now.gap_pct)
    IS DISTINCT FROM
    (was.minutes_since_prev, was.has_time_gap, was.is_session_start, was.gap_points, was.gap_pct)
