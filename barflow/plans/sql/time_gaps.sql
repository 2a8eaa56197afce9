-- uses: processed_bars
SELECT * FROM processed_bars WHERE has_time_gap
