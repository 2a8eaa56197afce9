-- uses: tick_bars
SELECT * FROM tick_bars WHERE timeframe IN ('M15', 'M5')
