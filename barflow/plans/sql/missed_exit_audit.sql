-- uses: missed_exits
SELECT * FROM missed_exits
