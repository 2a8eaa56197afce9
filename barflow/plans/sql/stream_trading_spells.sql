WITH paused AS (
    SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY symbol ORDER BY ts, seq))) / 1e6
        AS pause
    FROM (SELECT DISTINCT * FROM ticks WHERE ts IS NOT NULL)
)
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS ticks,
    sum(coalesce(volume, 0))::BIGINT AS volume, first(pause ORDER BY ts, seq) AS pause_seconds
FROM (
    SELECT *, count(*) FILTER (pause > 300) OVER (PARTITION BY symbol ORDER BY ts, seq) AS spell
    FROM paused
)
GROUP BY symbol, spell
