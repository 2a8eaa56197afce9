-- uses: accepted_file_bars
SELECT symbol, time, clock AS datetime, clock AS datetime_market,
    timezone('America/Sao_Paulo', to_timestamp(time)) AS datetime_utc_to_market, timeframe,
    open, high, low, close, tick_volume, spread, real_volume,
    (time - lag(time) OVER series) / 60 AS minutes_since_prev,
    width AS expected_minutes,
    coalesce(minutes_since_prev > width, false) AS has_time_gap,
    coalesce(clock::DATE != lag(clock::DATE) OVER series, true) AS is_session_start,
    open - lag(close) OVER series AS gap_points,
    gap_points / nullif(lag(close) OVER series, 0) AS gap_pct,
    abs(gap_points) AS gap_abs,
    coalesce(sign(gap_points), 0)::INT AS gap_direction
FROM accepted_file_bars
WINDOW series AS (PARTITION BY symbol, timeframe ORDER BY time NULLS LAST)
