-- uses: sound_bars
SELECT symbol, timeframe, time, extreme, price, body_edge,
    abs(price - body_edge) / body_edge * 100 AS wick_pct
FROM (
    SELECT *, 'high' AS extreme, high AS price, greatest(open, close) AS body_edge FROM sound_bars
    UNION ALL SELECT *, 'low', low, least(open, close) FROM sound_bars
)
WHERE wick_pct > 20
