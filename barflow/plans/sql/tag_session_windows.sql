-- uses: latest_bars
SELECT symbol, timeframe, time, clock AS datetime_market,
    clock::TIME NOT BETWEEN '09:00' AND '18:25' AS out_of_session,
    clock::TIME BETWEEN '09:00' AND '10:00' AS opening_block,
    clock::TIME BETWEEN '10:00' AND '16:30' AS decision_window,
    clock::TIME >= '16:30' AS stop_new_entries,
    clock::TIME >= '17:00' AS flat_deadline,
    clock::TIME BETWEEN '17:00' AND '17:15' AS settlement_window
FROM latest_bars WHERE timeframe != 'D1'
