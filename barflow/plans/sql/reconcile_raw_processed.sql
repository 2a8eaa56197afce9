-- uses: processed_bars
WITH raw AS (
    SELECT symbol, timeframe, count(*) AS n, count(DISTINCT time) AS times
    FROM (
        SELECT symbol, timeframe, time FROM raw_bars
        UNION ALL
        SELECT symbol, timeframe, unnest(rates).time FROM (SELECT DISTINCT * FROM rate_batches)
    )
    GROUP BY ALL
), processed AS (
    SELECT symbol, timeframe, count(*) AS processed_rows,
        min(datetime) AS first_processed_datetime, max(datetime) AS last_processed_datetime,
        CASE WHEN timeframe != 'D1' THEN greatest(count(time), 1) END AS timed,
        count(*) FILTER (datetime::TIME BETWEEN '09:00' AND '18:25') AS official,
        count(*) FILTER (datetime::TIME BETWEEN '10:00' AND '16:30') AS decision
    FROM processed_bars GROUP BY symbol, timeframe
), symbols AS (
    SELECT symbol FROM raw_bars UNION SELECT symbol FROM rate_batches
)
SELECT symbol, timeframe, processed_rows IS NOT NULL AS processed_exists, processed_rows,
    coalesce(n, 0) AS raw_rows, coalesce(times, 0) AS raw_unique_time_rows,
    processed_rows - raw_unique_time_rows AS row_delta_vs_raw_unique,
    first_processed_datetime, last_processed_datetime,
    printf('%.4f', official / timed * 100)::DOUBLE AS processed_official_pct,
    printf('%.4f', decision / timed * 100)::DOUBLE AS processed_decision_pct,
    CASE WHEN processed_exists THEN 0::BIGINT END AS duplicate_datetime_rows
FROM (SELECT symbol, timeframe FROM symbols, timeframes)
LEFT JOIN raw USING (symbol, timeframe) LEFT JOIN processed USING (symbol, timeframe)
