-- uses: processed_bars
SELECT * FROM processed_bars
