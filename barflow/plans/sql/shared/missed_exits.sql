-- uses: m5_bars
SELECT trade_id, run_id, clock AS trigger_time, if(stopped, 'stop', 'target') AS trigger_kind,
    (epoch_us(exit_time) - (time + 300) * 1000000) / 1e6 AS seconds_late
FROM (
    SELECT *, if(side = 1, low <= stop_price, high >= stop_price) AS stopped,
        if(side = 1, high >= target_price, low <= target_price) AS targeted
    FROM trade_log JOIN m5_bars USING (symbol)
    WHERE clock >= entry_time AND clock + INTERVAL 5 MINUTE <= exit_time
)
WHERE stopped OR targeted
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY time) = 1
