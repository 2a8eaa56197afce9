-- uses: stepped_bars, expiries
SELECT symbol, decision_time,
    CASE WHEN decision_time::TIME NOT BETWEEN '10:00' AND '16:30' THEN 'outside_window'
        WHEN day_kind IS DISTINCT FROM 'regular' THEN 'irregular_day'
        WHEN decision_time::DATE IN (SELECT expiry_date FROM expiries) THEN 'expiry_day'
        WHEN open + high + low + close IS NULL OR low <= 0
            OR open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'bad_prices'
        WHEN prev_time IS NULL OR minutes_since_prev > 15 THEN 'after_gap'
        ELSE 'eligible' END AS status
FROM (SELECT *, clock + INTERVAL 15 MINUTE AS decision_time FROM stepped_bars)
LEFT JOIN market_calendar ON market_date = decision_time::DATE
WHERE timeframe = 'M15'
