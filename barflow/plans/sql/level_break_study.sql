-- uses: m15_bars
WITH known AS (
    SELECT *, lag(close) OVER today AS last_close,
        max(high) OVER earlier AS day_high, min(low) OVER earlier AS day_low,
        sum((high + low + close) / 3 * real_volume) FILTER (real_volume > 0) OVER earlier
            / sum(real_volume) FILTER (real_volume > 0) OVER earlier AS vwap,
        (SELECT arg_max(close, time) FROM m15_bars AS past
            WHERE past.symbol = bar.symbol AND past.date < bar.date) AS previous_close
    FROM m15_bars AS bar
    WINDOW today AS (PARTITION BY symbol, date ORDER BY time),
        earlier AS (today ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), breaks AS (
    SELECT *, sign(close - level)::INT AS side
    FROM (
        SELECT *, unnest(['day_high', 'day_low', 'vwap', 'previous_close']) AS level_name,
            unnest([day_high, day_low, round(vwap, 4), previous_close]) AS level
        FROM known WHERE decision_time::TIME BETWEEN '10:00' AND '16:30'
    )
    WHERE close > level AND last_close <= level AND level_name != 'day_low'
        OR close < level AND last_close >= level AND level_name != 'day_high'
)
SELECT b.symbol, level_name, side, count(*) AS events,
    count(*) FILTER (side * (later.close - level) > 0) AS accepted,
    avg(side * (later.close - b.close)) AS mean_move
FROM breaks AS b JOIN m15_bars AS later ON later.symbol = b.symbol AND later.time = b.time + 3600
GROUP BY ALL
