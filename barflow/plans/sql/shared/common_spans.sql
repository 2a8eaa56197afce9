-- Symbols whose M15 and M5 bars overlap, and that overlap.
-- uses: latest_bars
SELECT symbol, max(opens) AS common_start, min(closes) AS common_end
FROM (
    SELECT symbol, timeframe, min(clock) AS opens, max(clock) AS closes
    FROM latest_bars WHERE timeframe IN ('M15', 'M5') GROUP BY ALL
)
GROUP BY symbol HAVING count(*) = 2 AND common_start <= common_end
