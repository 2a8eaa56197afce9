-- uses: closed_trades
WITH trades AS (
    SELECT *, entry_time::DATE AS date,
        row_number() OVER (PARTITION BY run_id, date ORDER BY entry_time, trade_id) AS turn,
        sum(net) OVER (PARTITION BY run_id, date ORDER BY exit_time, trade_id) AS realised
    FROM closed_trades
), limited AS (
    SELECT trades.*, 'none' AS daily_limit, true AS taken FROM trades
    UNION ALL
    SELECT trades.*, 'max_trades_' || cap, turn <= cap FROM trades, unnest([1, 2, 4]) AS caps (cap)
    UNION ALL
    SELECT t.*, 'daily_stop_' || stop, NOT EXISTS (
        FROM trades AS e WHERE e.run_id = t.run_id AND e.date = t.date
            AND e.realised <= -stop AND e.exit_time < t.entry_time
    )
    FROM trades AS t, unnest([100, 200, 400]) AS stops (stop)
), days AS (
    SELECT strategy, daily_limit, run_id, date, count(*) FILTER (taken) AS kept,
        count(*) FILTER (NOT taken) AS skipped, sum(if(taken, net, 0)) AS result
    FROM limited GROUP BY ALL
)
SELECT strategy, daily_limit, sum(kept)::BIGINT AS trades_taken,
    sum(skipped)::BIGINT AS trades_skipped, count(*) FILTER (skipped > 0) AS days_limited,
    sum(result)::DECIMAL(28, 4) AS net_pnl, min(result)::DECIMAL(28, 4) AS worst_day
FROM days GROUP BY ALL
