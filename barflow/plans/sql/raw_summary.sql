-- uses: file_rows, timeframes
WITH lines AS (
    SELECT *, make_timestamp(time * 1000000) AS clock,
        timezone('America/Sao_Paulo', to_timestamp(time)) AS audit_clock,
        (time - lag(time) OVER (PARTITION BY symbol, timeframe ORDER BY time)) / 60 AS step
    FROM file_rows
), files AS (
    SELECT symbol, timeframe, file_size_bytes, count(line_no) AS n, count(time) AS valid_time_rows,
        missing_columns,
        if('time' IN header, n - count(DISTINCT time) - (n > count(time))::INT, 0)
            AS duplicate_time_rows,
        count(DISTINCT time) AS normalized_unique_time_rows,
        min(audit_clock) AS first_utc_to_market, max(audit_clock) AS last_utc_to_market,
        min(clock) AS first_raw_clock, max(clock) AS last_raw_clock,
        count(DISTINCT clock::DATE) AS unique_days_raw_clock,
        CASE WHEN timeframe != 'D1' THEN greatest(count(time), 1) END AS intraday,
        printf('%.4f', count(*) FILTER (audit_clock::TIME BETWEEN '09:00' AND '18:25')
            / intraday * 100)::DOUBLE AS utc_market_official_pct,
        printf('%.4f', count(*) FILTER (clock::TIME BETWEEN '09:00' AND '18:25')
            / intraday * 100)::DOUBLE AS raw_clock_official_pct,
        printf('%.4f', count(*) FILTER (audit_clock::TIME BETWEEN '10:00' AND '16:30')
            / intraday * 100)::DOUBLE AS utc_market_decision_pct,
        printf('%.4f', count(*) FILTER (clock::TIME BETWEEN '10:00' AND '16:30')
            / intraday * 100)::DOUBLE AS raw_clock_decision_pct,
        CASE WHEN timeframe = 'D1' THEN 'raw_clock_daily'
            WHEN raw_clock_official_pct >= 95
                AND raw_clock_official_pct - utc_market_official_pct >= 15 THEN 'raw_clock'
            WHEN utc_market_official_pct >= 95
                AND utc_market_official_pct - raw_clock_official_pct >= 15 THEN 'utc_to_market'
            ELSE 'review' END AS recommended_time_interpretation,
        count(*) FILTER (step > width) AS gap_rows,
        printf('%.4f', gap_rows / greatest(count(time), 1) * 100)::DOUBLE AS gap_rows_pct,
        printf('%.4f', max(step))::DOUBLE AS max_minutes_since_prev,
        printf('%.4f', count(line_no)
            FILTER ('real_volume' IN header AND coalesce(real_volume, 0) = 0)
            / greatest(n, 1) * 100)::DOUBLE AS real_volume_zero_pct,
        printf('%.4f', count(line_no)
            FILTER ('tick_volume' IN header AND coalesce(tick_volume, 0) = 0)
            / greatest(n, 1) * 100)::DOUBLE AS tick_volume_zero_pct,
        printf('%.4f', sum(spread) / count(spread))::DOUBLE AS spread_mean,
        printf('%.4f', quantile_cont(spread, 0.95))::DOUBLE AS spread_p95,
        max(spread)::DOUBLE AS spread_max,
        count(*) FILTER (spread < 0) AS spread_negative_rows,
        count(*) FILTER (high < low) AS high_low_anomalies,
        count(*) FILTER (high < open OR high < close) AS high_price_anomalies,
        count(*) FILTER (low > open OR low > close) AS low_price_anomalies,
        count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0)
            AS non_positive_price_rows
    FROM bar_files JOIN timeframes USING (timeframe) LEFT JOIN lines USING (symbol, timeframe)
    GROUP BY symbol, timeframe, header, file_size_bytes, missing_columns
)
SELECT symbol, timeframe, n IS NOT NULL AS raw_exists,
    symbol || '_' || timeframe || '.csv' AS raw_file, file_size_bytes, coalesce(n, 0) AS rows,
    files.* EXCLUDE (symbol, timeframe, file_size_bytes, n, intraday),
    if(raw_exists, 'review', 'block_missing_raw') AS decision
FROM (SELECT DISTINCT symbol, known.timeframe FROM bar_files, timeframes AS known)
LEFT JOIN files USING (symbol, timeframe)
