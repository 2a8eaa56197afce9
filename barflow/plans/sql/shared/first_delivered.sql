-- uses: delivered_bars
SELECT * EXCLUDE (place) FROM delivered_bars
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, time ORDER BY batch_id, place) = 1
