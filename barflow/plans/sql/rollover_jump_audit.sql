-- uses: daily_jumps
SELECT symbol, time, expiry_date, gap_points, gap_pct, typical_gap_pct,
    coalesce(abs(gap_pct) > 5 * typical_gap_pct, false) AS abnormal
FROM daily_jumps LEFT JOIN (
    SELECT symbol, median(abs(gap_pct)) AS typical_gap_pct
    FROM daily_jumps WHERE expiry_date IS NULL GROUP BY symbol
) USING (symbol)
WHERE expiry_date IS NOT NULL
