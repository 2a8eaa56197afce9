-- uses: sound_bars
SELECT *, clock + INTERVAL 15 MINUTE AS decision_time FROM sound_bars WHERE timeframe = 'M15'
