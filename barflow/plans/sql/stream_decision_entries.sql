-- uses: first_delivered
SELECT d.symbol, make_timestamp((d.time + 900) * 1000000) AS decision_time, d.close AS signal_close,
    make_timestamp(e.time * 1000000) AS entry_time, e.open AS entry_price
FROM first_delivered AS d JOIN first_delivered AS e
    ON e.symbol = d.symbol AND e.time >= d.time + 900 AND e.time < d.time + 1800
WHERE d.timeframe = 'M15' AND e.timeframe = 'M5'
    AND decision_time::TIME BETWEEN '10:00' AND '16:30'
QUALIFY row_number() OVER (PARTITION BY d.symbol, d.time ORDER BY e.time) = 1
