-- uses: closed_trades
WITH days AS (
    SELECT run_id, exit_time::DATE AS date, count(*) AS trades, sum(net)::DECIMAL(28, 4) AS net_pnl,
        least(min(running), 0)::DECIMAL(28, 4) AS intraday_low
    FROM (
        SELECT *, sum(net) OVER (PARTITION BY run_id, exit_time::DATE ORDER BY exit_time, trade_id)
            AS running
        FROM closed_trades
    )
    GROUP BY ALL
), balances AS (
    SELECT *, (10000 + sum(net_pnl) OVER (PARTITION BY run_id ORDER BY date))::DECIMAL(28, 4)
        AS equity
    FROM days
)
SELECT *,
    (greatest(max(equity) OVER (PARTITION BY run_id ORDER BY date), 10000) - equity)::DECIMAL(28, 4)
        AS drawdown
FROM balances
