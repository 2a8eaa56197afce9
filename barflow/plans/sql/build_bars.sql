-- uses: tick_bars
SELECT * FROM tick_bars
