-- uses: merged_bars
SELECT * FROM merged_bars
