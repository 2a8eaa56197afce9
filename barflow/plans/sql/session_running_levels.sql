-- uses: sound_bars
SELECT symbol, timeframe, time, first(open) OVER today AS session_open,
    max(high) OVER today AS high_so_far, min(low) OVER today AS low_so_far,
    (sum(weight) OVER today)::BIGINT AS volume_so_far,
    sum((high + low + close) / 3 * weight) OVER today / nullif(volume_so_far, 0) AS vwap,
    coalesce(high > max(high) OVER earlier, false) AS new_high,
    coalesce(low < min(low) OVER earlier, false) AS new_low
FROM (SELECT *, if(real_volume > 0, real_volume, 0) AS weight FROM sound_bars)
WHERE timeframe IN ('M15', 'M5')
WINDOW today AS (PARTITION BY symbol, timeframe, date ORDER BY time),
    earlier AS (today ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
