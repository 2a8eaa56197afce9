-- uses: m15_bars
WITH levels AS (
    SELECT symbol, date, unnest([1, -1]) AS side, unnest([max(high), min(low)]) AS level
    FROM m15_bars WHERE hour(clock) = 9 GROUP BY symbol, date
), breaks AS (
    SELECT * FROM m15_bars JOIN levels USING (symbol, date)
    WHERE clock::TIME BETWEEN '10:00' AND '16:15' AND side * (close - level) > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, date, side ORDER BY time) = 1
)
SELECT b.symbol, b.date, side, b.decision_time, level, b.close,
    side * (later.close - level) > 0 AS accepted, side * (later.close - b.close) AS move_points
FROM breaks AS b
LEFT JOIN m15_bars AS later ON later.symbol = b.symbol AND later.time = b.time + 3600
