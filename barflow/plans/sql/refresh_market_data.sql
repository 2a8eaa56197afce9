-- uses: series_rows, admitted_bars
WITH store AS (
    SELECT *, time - lag(time) OVER (PARTITION BY symbol, timeframe ORDER BY time) AS step
    FROM (
        SELECT symbol, timeframe, time, high, low, real_volume, false AS added FROM series_rows
        UNION ALL SELECT symbol, timeframe, time, high, low, real_volume, true FROM admitted_bars
    ) JOIN timeframes USING (timeframe)
), series AS (
    SELECT symbol, timeframe, count(*) AS raw_rows, count(*) FILTER (added) AS added_rows,
        count(DISTINCT time) + (count(*) > count(time))::INT AS processed_rows,
        count(*) FILTER (step > width * 60) AS gap_rows,
        make_timestamp(max(time) * 1000000) AS last_datetime,
        count(*) FILTER (high < low) > 0 OR width <= 60 AND printf('%.4f',
            count(DISTINCT time)
                FILTER (make_timestamp(time * 1000000)::TIME BETWEEN '09:00' AND '18:25')
            / greatest(count(DISTINCT time), 1) * 100)::DOUBLE < 95 AS blocks,
        count(*) > count(DISTINCT time) OR printf('%.4f',
            count(*) FILTER (coalesce(real_volume, 0) = 0) / count(*) * 100)::DOUBLE > 20 AS warns
    FROM store GROUP BY symbol, timeframe, width
)
SELECT * EXCLUDE (blocks, warns),
    CASE WHEN count(*) OVER whole < 6 OR bool_or(blocks) OVER whole THEN 'blocked'
        WHEN bool_or(warns) OVER whole THEN 'approved_with_warnings' ELSE 'approved' END AS verdict
FROM series WINDOW whole AS (PARTITION BY symbol)
