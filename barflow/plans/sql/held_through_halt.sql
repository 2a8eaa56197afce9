WITH trades AS (SELECT DISTINCT * FROM trade_log)
SELECT held.trade_id, run_id, count(*) OVER (PARTITION BY held.trade_id) AS halts,
    halt.trade_id AS halt_trade_id, halt.exit_time AS halt_time, halt.exit_reason AS halt_reason,
    (epoch_us(held.exit_time) - epoch_us(halt.exit_time)) / 1e6 AS seconds_late
FROM trades AS held JOIN trades AS halt USING (run_id)
WHERE halt.exit_reason IN ('daily_stop', 'kill_switch') AND held.entry_time < halt.exit_time
    AND (held.exit_time IS NULL OR held.exit_time > halt.exit_time)
QUALIFY row_number() OVER (PARTITION BY held.trade_id ORDER BY halt.exit_time, halt.trade_id) = 1
