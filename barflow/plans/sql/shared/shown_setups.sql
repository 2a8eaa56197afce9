-- The setup and side of each decision that has one; a breakout beats a pullback.
-- uses: breakout_event_study, decisions
FROM (
    SELECT symbol, decision_time, 'breakout' AS setup, side FROM breakout_event_study
    UNION ALL
    SELECT d.symbol, d.decision_time, 'pullback', sign(h1.close - h1.open)::INT AS side
    FROM decisions AS d ASOF JOIN (FROM sound_bars WHERE timeframe = 'H1') AS h1
        ON d.symbol = h1.symbol AND d.date = h1.date AND d.time >= h1.time + 3600
    WHERE side * (d.close - d.open) < 0 AND side * (d.close - h1.open) > 0
)
QUALIFY row_number() OVER (PARTITION BY symbol, decision_time ORDER BY setup) = 1
