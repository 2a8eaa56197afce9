-- uses: m15_bars
WITH stretched AS (
    SELECT *, close - first(open) OVER (PARTITION BY symbol, date ORDER BY time) AS day_move,
        sum(high - low) OVER recent AS ranges, count(*) OVER recent AS n
    FROM m15_bars WINDOW recent AS (PARTITION BY symbol ORDER BY time ROWS 13 PRECEDING)
), moves AS (
    SELECT d.symbol, least(floor(14 * abs(day_move) / ranges), 8)::INT AS stretch,
        sign(day_move) * (later.close - d.close) AS move
    FROM stretched AS d
    JOIN m15_bars AS later ON later.symbol = d.symbol AND later.time = d.time + 3600
    WHERE d.decision_time::TIME BETWEEN '10:00' AND '16:30'
        AND n = 14 AND day_move != 0 AND ranges != 0
)
SELECT symbol, stretch, count(*) AS events, count(*) FILTER (move < 0) AS reversed,
    avg(move) AS mean_move, min(move) AS worst_move
FROM moves GROUP BY ALL
