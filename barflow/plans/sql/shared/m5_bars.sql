-- uses: sound_bars
SELECT * FROM sound_bars WHERE timeframe = 'M5'
