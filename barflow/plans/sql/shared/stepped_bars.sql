-- Latest bars with their predecessor's time and close.
-- uses: latest_bars
SELECT *, lag(time) OVER series AS prev_time, lag(clock) OVER series AS prev_clock,
    lag(close) OVER series AS prev_close, (time - lag(time) OVER series) / 60 AS minutes_since_prev
FROM latest_bars WINDOW series AS (PARTITION BY symbol, timeframe ORDER BY time)
