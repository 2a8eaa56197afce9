-- uses: decisions
WITH pullbacks AS (
    SELECT d.symbol, sign(h1.close - h1.open)::INT AS side, side * (later.close - d.close) AS move
    FROM decisions AS d
    ASOF JOIN (FROM sound_bars WHERE timeframe = 'H1') AS h1
        ON d.symbol = h1.symbol AND d.date = h1.date AND d.time >= h1.time + 3600
    JOIN m15_bars AS later ON later.symbol = d.symbol AND later.time = d.time + 3600
    WHERE side * (d.close - d.open) < 0 AND side * (d.close - h1.open) > 0
)
SELECT symbol, side, count(*) AS events, count(*) FILTER (move > 0) AS continued,
    avg(move) AS mean_move, median(move) AS median_move
FROM pullbacks GROUP BY ALL
