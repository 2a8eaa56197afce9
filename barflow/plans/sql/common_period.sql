-- uses: common_spans
WITH days AS (
    SELECT symbol, common_start, common_end, clock::DATE,
        count(*) FILTER (inside AND timeframe = 'M15') AS m15,
        count(*) FILTER (inside AND timeframe = 'M5') AS m5,
        count(*) FILTER (inside AND timeframe = 'M15' AND beneath = 3) AS covered
    FROM (
        SELECT *, clock BETWEEN common_start AND common_end AS inside,
            (SELECT count(*) FROM latest_bars AS fine
                WHERE fine.symbol = bar.symbol AND fine.timeframe = 'M5'
                    AND fine.time - bar.time IN (0, 300, 600)) AS beneath
        FROM latest_bars AS bar LEFT JOIN common_spans USING (symbol)
        WHERE timeframe IN ('M15', 'M5')
    )
    GROUP BY ALL
)
SELECT symbol, common_start, common_end, sum(m15)::BIGINT AS m15_bars, sum(m5)::BIGINT AS m5_bars,
    sum(covered)::BIGINT AS m15_fully_covered, count(*) FILTER (m15 > 0 AND m5 > 0) AS common_days
FROM days GROUP BY ALL
