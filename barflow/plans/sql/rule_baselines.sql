-- uses: m15_bars
WITH trades AS (
    SELECT bar.symbol, year(bar.clock)::INT AS year, later.close - entry.open AS move,
        unnest(['always_long', 'always_short', 'momentum', 'reversal']) AS rule,
        unnest([1, -1, sign(bar.close - bar.open), -sign(bar.close - bar.open)]) AS side
    FROM m15_bars AS bar
    JOIN m15_bars AS entry ON entry.symbol = bar.symbol AND entry.time = bar.time + 900
    JOIN m15_bars AS later ON later.symbol = bar.symbol AND later.time = bar.time + 3600
    WHERE bar.clock::TIME BETWEEN '09:45' AND '15:45'
)
SELECT symbol, year, rule, count(*) AS events, count(*) FILTER (side * move > 50) AS wins,
    sum(side * move - 50) AS net_total, avg(side * move - 50) AS net_mean
FROM trades WHERE side != 0 GROUP BY ALL
