-- uses: decisions, m5_bars
SELECT d.symbol, d.decision_time, d.close AS signal_close, e.clock AS entry_time,
    e.open AS entry_price, (e.time - d.time - 900) / 60 AS delay_minutes,
    e.open - d.close AS entry_gap_points
FROM decisions AS d LEFT JOIN m5_bars AS e
    ON e.symbol = d.symbol AND e.date = d.date
    AND e.clock >= d.decision_time AND e.clock::TIME <= '16:30'
QUALIFY row_number() OVER (PARTITION BY d.symbol, d.time ORDER BY e.time) = 1
