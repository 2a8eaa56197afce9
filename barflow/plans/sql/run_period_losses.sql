-- uses: closed_trades
WITH placed AS (
    SELECT run_id, trade_id, exit_time, net, period,
        date_trunc(period, exit_time)::DATE AS period_start
    FROM (SELECT DISTINCT run_id, trade_id, exit_time FROM trade_log WHERE exit_time IS NOT NULL)
    LEFT JOIN (SELECT trade_id, net FROM closed_trades) USING (trade_id),
        (VALUES ('week'), ('month')) AS periods (period)
), summed AS (
    SELECT *, sum(coalesce(net, 0)) OVER (PARTITION BY run_id, period, exit_time::DATE) AS of_day,
        sum(coalesce(net, 0))
            OVER (PARTITION BY run_id, period, period_start ORDER BY exit_time, trade_id) AS running
    FROM placed
)
SELECT run_id, period, period_start, count(*) AS trades, count(*) - count(net) AS unpriced,
    coalesce(sum(net), 0)::DECIMAL(28, 4) AS net_pnl, min(of_day)::DECIMAL(28, 4) AS worst_day,
    least(min(running), 0)::DECIMAL(28, 4) AS period_low
FROM summed GROUP BY ALL
