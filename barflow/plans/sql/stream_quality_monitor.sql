-- uses: series_rows
SELECT symbol, timeframe, clock::DATE AS date, count(*) AS rows,
    count(*) FILTER (width <= 60 AND clock::TIME NOT BETWEEN '09:00' AND '18:25')
        AS out_of_session_rows,
    count(*) FILTER (coalesce(real_volume, 0) = 0) AS zero_volume_rows,
    count(*) FILTER (high < low) AS high_low_anomalies,
    CASE WHEN high_low_anomalies > 0 OR out_of_session_rows * 20 > count(*) THEN 'blocker'
        WHEN zero_volume_rows * 5 > count(*) THEN 'warning' ELSE 'ok' END AS alert
FROM series_rows GROUP BY 1, 2, 3
