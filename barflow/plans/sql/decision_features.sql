-- uses: m15_bars
WITH known AS (
    SELECT *, avg(high - low) OVER (PARTITION BY symbol ORDER BY time ROWS 13 PRECEDING)
            AS mean_range,
        first(open) OVER today AS day_open,
        sum((high + low + close) / 3 * real_volume) FILTER (real_volume > 0) OVER today
            / sum(real_volume) FILTER (real_volume > 0) OVER today AS vwap,
        max(high) FILTER (hour(clock) = 9) OVER today AS hour_high,
        min(low) FILTER (hour(clock) = 9) OVER today AS hour_low,
        max(high) OVER today AS day_high, min(low) OVER today AS day_low
    FROM m15_bars WINDOW today AS (PARTITION BY symbol, date ORDER BY time)
)
SELECT d.symbol, decision_time, (hour(decision_time) * 60 + minute(decision_time))::INT
        AS minute_of_day,
    mean_range, d.close - day_open AS day_move, d.close / vwap AS vwap_ratio,
    (d.close - hour_low) / nullif(hour_high - hour_low, 0) AS opening_position,
    (d.close - day_low) / nullif(day_high - day_low, 0) AS day_position,
    h1.close - h1.open AS h1_move
FROM known AS d ASOF LEFT JOIN (FROM sound_bars WHERE timeframe = 'H1') AS h1
    ON d.symbol = h1.symbol AND d.time + 900 >= h1.time + 3600
WHERE decision_time::TIME BETWEEN '10:00' AND '16:30'
