-- uses: daily_jumps
SELECT symbol, timeframe, time, adjustment, open + adjustment AS open, high + adjustment AS high,
    low + adjustment AS low, close + adjustment AS close
FROM (
    SELECT *, (
        SELECT coalesce(sum(gap_points), 0) FROM daily_jumps AS roll
        WHERE roll.symbol = bar.symbol AND roll.expiry_date IS NOT NULL AND roll.date > bar.date
    ) AS adjustment
    FROM sound_bars AS bar
    WHERE symbol IN (SELECT symbol FROM instruments WHERE kind = 'continuous')
)
