WITH trades AS (SELECT DISTINCT * FROM trade_log), history AS (
    SELECT t.trade_id, bool_or(e.symbol = t.symbol AND e.exit_time > t.entry_time) AS pyramiding,
        bool_or(e.exit_reason IN ('daily_stop', 'kill_switch')
            AND e.exit_time::DATE = t.entry_time::DATE AND e.exit_time <= t.entry_time) AS halted
    FROM trades AS t JOIN trades AS e USING (run_id)
    WHERE (e.entry_time, e.trade_id) < (t.entry_time, t.trade_id)
    GROUP BY t.trade_id
)
SELECT trade_id, run_id, rule, critical
FROM trades LEFT JOIN history USING (trade_id), LATERAL (VALUES
    ('entry_too_early', false, entry_time::TIME < '10:00'),
    ('entry_too_late', false, entry_time::TIME > '16:30'),
    ('entry_not_after_signal', false, entry_time <= signal_time),
    ('past_flat_deadline', true, exit_time > entry_time::DATE + INTERVAL 17 HOUR),
    ('overnight', true, exit_time::DATE > entry_time::DATE),
    ('never_closed', true, exit_time IS NULL),
    ('oversized', false, contracts > 1),
    ('forced_close', true, exit_reason = 'forced'),
    ('pyramiding', false, pyramiding),
    ('entry_after_halt', false, halted)
) AS rules (rule, critical, broken)
WHERE broken
