-- One row per symbol, timeframe and quality rule that the stored bars break.
-- uses: series_rows
WITH series AS (
    SELECT symbol, timeframe, width, count(ingest_seq) AS n, count(DISTINCT time) AS times,
        count(ingest_seq) > count(time) AS untimed,
        count(DISTINCT time) FILTER (clock::TIME BETWEEN '09:00' AND '18:25') AS inside,
        count(*) FILTER (high < low) AS inverted,
        count(ingest_seq) FILTER (coalesce(real_volume, 0) = 0) AS silent
    FROM (SELECT DISTINCT symbol, known.* FROM raw_bars, timeframes AS known)
    LEFT JOIN series_rows USING (symbol, timeframe, width)
    GROUP BY ALL
)
SELECT symbol, timeframe, width, rule, severity
FROM series, LATERAL (VALUES
    ('missing_raw', 'blocker', n = 0),
    ('session_misfit', 'blocker',
        width <= 60 AND (times = 0 OR printf('%.4f', inside / times * 100)::DOUBLE < 95)),
    ('high_below_low', 'blocker', inverted > 0),
    ('duplicate_times', 'warning', n > times + untimed::INT),
    ('zero_real_volume', 'warning', n > 0 AND printf('%.4f', silent / n * 100)::DOUBLE > 20),
    ('missing_processed', 'warning', n = 0),
    ('row_delta', 'warning', untimed)
) AS rules (rule, severity, broken)
WHERE broken
