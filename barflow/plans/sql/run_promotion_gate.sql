-- uses: violations, missed_exits, held_through_halt, daily_equity
WITH trades AS (
    SELECT *, (SELECT count(*) FROM m5_bars WHERE symbol = trade.symbol
            AND clock >= entry_time AND clock + INTERVAL 5 MINUTE <= exit_time) AS bars_seen,
        floor(epoch_us(exit_time) / 3e8) - ceil(epoch_us(entry_time) / 3e8) AS bars_due
    FROM (SELECT DISTINCT * FROM trade_log) AS trade
), counted AS (
    SELECT run_id, count(*) AS trades,
        (SELECT count(*) FROM violations WHERE run_id = t.run_id AND critical) AS critical_violations,
        (SELECT count(*) FROM held_through_halt WHERE run_id = t.run_id) AS held_through_halt,
        (SELECT count(*) FROM missed_exits WHERE run_id = t.run_id) AS missed_exits,
        count(*) FILTER (bars_seen < bars_due) AS unchecked_trades,
        count(*) FILTER (trade_id NOT IN (SELECT trade_id FROM closed_trades)) AS unpriced_trades
    FROM trades AS t GROUP BY run_id
)
SELECT *,
    CASE WHEN critical_violations + held_through_halt + missed_exits > 0 THEN 'operating_failure'
        WHEN unchecked_trades + unpriced_trades > 0 THEN 'unverified'
        WHEN net_pnl > 0 THEN 'promotable' ELSE 'unprofitable' END AS verdict
FROM counted LEFT JOIN (
    SELECT run_id, sum(net_pnl)::DECIMAL(28, 4) AS net_pnl, max(drawdown) AS max_drawdown
    FROM daily_equity GROUP BY run_id
) USING (run_id)
