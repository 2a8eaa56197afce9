-- uses: m5_bars
WITH trades AS (SELECT DISTINCT * FROM trade_log), paths AS (
    SELECT trade_id, side, stop_price, target_price, time, open, close,
        first(open) OVER whole AS entered_at, lead(time) OVER whole IS NULL AS is_last,
        if(side = 1, low <= stop_price, high >= stop_price) AS stopped,
        if(side = 1, high >= target_price, low <= target_price) AS arrived
    FROM trades JOIN m5_bars ON m5_bars.symbol = trades.symbol AND date = signal_time::DATE
    WHERE clock >= signal_time AND clock < signal_time + INTERVAL 60 MINUTE AND hour(clock) < 17
    WINDOW whole AS (PARTITION BY trade_id ORDER BY time)
), replays AS (
    SELECT trade_id,
        CASE WHEN stopped THEN 'stop' WHEN arrived THEN 'target' ELSE 'time' END AS replay_reason,
        CASE WHEN stopped THEN least(side * stop_price::DOUBLE, side * open)
            WHEN arrived THEN side * target_price::DOUBLE ELSE side * close END
            - side * entered_at AS replay_points
    FROM paths WHERE stopped OR arrived OR is_last
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY time) = 1
)
SELECT trade_id, run_id, replay_reason, replay_points,
    if(exit_time IS NULL, NULL, side * (exit_price - entry_price))::DOUBLE AS logged_points,
    CASE WHEN replay_points IS NULL OR logged_points IS NULL THEN 'unchecked'
        WHEN exit_reason IS DISTINCT FROM replay_reason THEN 'different_exit'
        WHEN abs(replay_points - logged_points) > 40 THEN 'different_result'
        ELSE 'consistent' END AS status
FROM trades LEFT JOIN replays USING (trade_id)
