-- uses: latest_bars
WITH bars AS (SELECT *, clock + to_minutes(width) AS closed_at FROM latest_bars)
SELECT m15.symbol, m15.closed_at AS decision_time, m15.close,
    h1.clock AS h1_start, h1.close AS h1_close, h4.clock AS h4_start, h4.close AS h4_close,
    d1.clock AS d1_start, d1.close AS d1_close
FROM (FROM bars WHERE timeframe = 'M15') AS m15
ASOF LEFT JOIN (FROM bars WHERE timeframe = 'H1') AS h1
    ON m15.symbol = h1.symbol AND m15.closed_at >= h1.closed_at
ASOF LEFT JOIN (FROM bars WHERE timeframe = 'H4') AS h4
    ON m15.symbol = h4.symbol AND m15.closed_at >= h4.closed_at
ASOF LEFT JOIN (FROM bars WHERE timeframe = 'D1') AS d1
    ON m15.symbol = d1.symbol AND m15.closed_at >= d1.closed_at
