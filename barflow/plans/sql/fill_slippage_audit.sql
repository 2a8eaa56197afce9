WITH trades AS (SELECT DISTINCT * FROM trade_log), fills AS (
    SELECT symbol, 'entry' AS leg, entry_time AS filled, entry_price AS paid, side AS way FROM trades
    UNION ALL
    SELECT symbol, 'exit', exit_time, exit_price, -side FROM trades
    WHERE exit_time IS NOT NULL AND exit_price IS NOT NULL
), last_ticks AS (
    SELECT symbol, ts, arg_max(price, seq) AS price FROM ticks
    WHERE ts IS NOT NULL AND price > 0 AND NOT isnan(price) GROUP BY ALL
), slipped AS (
    SELECT fills.*,
        CASE WHEN ts >= filled - INTERVAL 60 SECOND THEN way * (paid::DOUBLE - price) END AS points
    FROM fills ASOF LEFT JOIN last_ticks ON fills.symbol = last_ticks.symbol AND filled >= ts
)
SELECT symbol, leg, hour(filled)::INT AS hour, count(*) AS fills, count(points) AS matched,
    avg(points) AS mean_slippage, quantile_cont(points, 0.95) AS p95_slippage,
    count(*) FILTER (points > 5) AS over_optimistic, count(*) FILTER (points > 10) AS over_base,
    count(*) FILTER (points > 20) AS over_approval
FROM slipped GROUP BY ALL
