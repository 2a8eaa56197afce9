-- uses: stepped_bars
SELECT symbol, timeframe, time, ingest_seq, minutes_since_prev,
    coalesce(minutes_since_prev > width, false) AS has_time_gap,
    coalesce(clock::DATE != prev_clock::DATE, true) AS is_session_start,
    open - prev_close AS gap_points, gap_points / nullif(prev_close, 0) AS gap_pct,
    coalesce(sign(gap_points), 0)::INT AS gap_direction
FROM stepped_bars
