-- uses: m5_bars
WITH openings AS (
    SELECT symbol, date, time AS opened,
        lag(close) OVER (PARTITION BY symbol ORDER BY time) AS last_close, open - last_close AS gap
    FROM m5_bars QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY time) = 1
), days AS (
    SELECT symbol, date, gap, min((time - opened) / 60)
        FILTER (gap > 0 AND low <= last_close OR gap < 0 AND high >= last_close) AS fill_minutes
    FROM openings JOIN m5_bars USING (symbol, date) WHERE gap != 0 GROUP BY ALL
)
SELECT symbol, sign(gap)::INT AS gap_direction, count(*) AS sessions,
    count(fill_minutes) AS filled_sessions, avg(abs(gap)) AS gap_abs_mean,
    median(fill_minutes) AS median_fill_minutes
FROM days GROUP BY ALL
