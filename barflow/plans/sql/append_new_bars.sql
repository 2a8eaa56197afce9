-- uses: admitted_bars
SELECT * FROM admitted_bars
