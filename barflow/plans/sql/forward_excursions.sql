-- uses: decisions, m5_bars
SELECT d.symbol, decision_time, count(*) AS path_bars, arg_min(p.open, p.time) AS entry_price,
    arg_max(p.close, p.time) - entry_price AS future_return, max(p.high) - entry_price AS mfe,
    entry_price - min(p.low) AS mae, max(p.clock) + INTERVAL 5 MINUTE AS label_end_time
FROM decisions AS d JOIN m5_bars AS p USING (symbol, date)
WHERE p.clock >= decision_time AND p.clock < decision_time + INTERVAL 60 MINUTE
    AND p.clock::TIME < '17:00'
GROUP BY d.symbol, decision_time
