-- uses: latest_bars
SELECT symbol, timeframe, time, volume, count(volume) OVER history AS history_bars,
    avg(volume) OVER history AS usual_volume, volume / nullif(usual_volume, 0) AS relative_volume
FROM (SELECT *, CASE WHEN real_volume >= 0 THEN real_volume END AS volume FROM latest_bars)
WHERE timeframe IN ('M15', 'M5')
WINDOW history AS (
    PARTITION BY symbol, timeframe, clock::TIME ORDER BY time
    ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
)
