-- uses: decisions, m5_bars
WITH paths AS (
    SELECT d.symbol, decision_time, p.clock, p.close, first(p.open) OVER whole AS entry_price,
        CASE WHEN p.low <= entry_price - 300 THEN -1 WHEN p.high >= entry_price + 300 THEN 1
            ELSE 0 END AS label,
        lead(p.time) OVER whole IS NULL AS is_last
    FROM decisions AS d JOIN m5_bars AS p USING (symbol, date)
    WHERE p.clock >= decision_time AND p.clock::TIME < '17:00'
    WINDOW whole AS (PARTITION BY d.symbol, decision_time ORDER BY p.time)
    QUALIFY first(p.clock::TIME) OVER whole <= '16:30'
)
SELECT symbol, decision_time, entry_price, label,
    CASE label WHEN -1 THEN 'stop' WHEN 1 THEN 'target' ELSE 'time' END AS exit_reason,
    if(label = 0, close, entry_price + 300 * label) AS exit_price,
    clock + INTERVAL 5 MINUTE AS label_end_time
FROM paths WHERE label != 0 OR is_last
QUALIFY row_number() OVER (PARTITION BY symbol, decision_time ORDER BY clock) = 1
