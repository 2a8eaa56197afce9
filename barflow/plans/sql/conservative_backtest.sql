-- uses: research_dataset, shown_setups, m5_bars
WITH RECURSIVE signals AS (
    FROM shown_setups SEMI JOIN research_dataset USING (symbol, decision_time)
), paths AS (
    SELECT s.*, p.clock, p.open, p.close,
        first(p.clock) OVER whole AS entry_time, first(p.open) OVER whole AS entry_price,
        if(side = 1, p.low <= entry_price - 300, p.high >= entry_price + 300) AS stopped,
        if(side = 1, p.high >= entry_price + 300, p.low <= entry_price - 300) AS arrived,
        lead(p.time) OVER whole IS NULL AS is_last
    FROM signals AS s JOIN m5_bars AS p ON p.symbol = s.symbol AND p.date = decision_time::DATE
    WHERE p.clock >= decision_time AND p.clock::TIME < '17:00'
    WINDOW whole AS (PARTITION BY s.symbol, decision_time ORDER BY p.time)
), outcomes AS MATERIALIZED (
    SELECT symbol, decision_time, setup, side, entry_time, entry_price,
        least(clock + INTERVAL 5 MINUTE, clock::DATE + INTERVAL 17 HOUR) AS exit_time,
        CASE WHEN stopped THEN side * least(side * open, side * entry_price - 300)
            WHEN arrived THEN entry_price + side * 300 ELSE close END AS exit_price,
        CASE WHEN stopped THEN 'stop' WHEN arrived THEN 'target' ELSE 'time' END AS exit_reason
    FROM paths WHERE entry_time::TIME <= '16:30' AND (stopped OR arrived OR is_last)
    QUALIFY row_number() OVER (PARTITION BY symbol, decision_time ORDER BY clock) = 1
), taken AS (
    (FROM outcomes QUALIFY row_number()
        OVER (PARTITION BY symbol, decision_time::DATE ORDER BY decision_time) = 1)
    UNION ALL
    (SELECT later.* FROM taken JOIN outcomes AS later
        ON later.symbol = taken.symbol AND later.decision_time::DATE = taken.decision_time::DATE
        AND later.decision_time >= taken.exit_time
    QUALIFY row_number()
        OVER (PARTITION BY taken.symbol, taken.decision_time ORDER BY later.decision_time) = 1)
)
SELECT taken.*,
    (side * (exit_price - entry_price) - 40) * point_value::DOUBLE - 2 AS net_pnl,
    (side * (exit_price - entry_price) - 40) * point_value::DOUBLE - 19.5 AS stress_pnl
FROM taken JOIN instruments USING (symbol)
