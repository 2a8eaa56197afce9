-- uses: m15_bars, expiries
WITH moves AS (
    SELECT bar.symbol,
        (hour(bar.decision_time) * 60 + minute(bar.decision_time))::INT AS minute_of_day,
        bar.decision_time::DATE IN (SELECT expiry_date FROM expiries) AS expiry_day,
        abs(later.close - bar.close) AS move
    FROM m15_bars AS bar
    JOIN m15_bars AS later ON later.symbol = bar.symbol AND later.time = bar.time + 3600
)
SELECT symbol, minute_of_day, expiry_day, count(*) AS events, avg(move) AS mean_move,
    max(move) AS max_move, quantile_cont(move, 0.95) AS p95_move,
    count(*) FILTER (move <= 50) / count(*) AS below_cost_share
FROM moves GROUP BY ALL
