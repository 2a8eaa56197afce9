-- uses: daily_equity
SELECT * FROM daily_equity
