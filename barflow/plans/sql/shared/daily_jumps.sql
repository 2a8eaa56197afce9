-- Sound D1 bars of continuous symbols with a predecessor. Only rolls have an expiry date.
-- uses: sound_bars, expiries
SELECT symbol, time, date, open - prev_close AS gap_points, gap_points / prev_close AS gap_pct,
    (SELECT max(expiry_date) FROM expiries WHERE expiry_date > prev_date AND expiry_date <= date)
        AS expiry_date
FROM (
    SELECT *, lag(close) OVER series AS prev_close, lag(date) OVER series AS prev_date
    FROM sound_bars
    WHERE timeframe = 'D1' AND symbol IN (SELECT symbol FROM instruments WHERE kind = 'continuous')
    WINDOW series AS (PARTITION BY symbol ORDER BY time)
)
WHERE prev_date IS NOT NULL
