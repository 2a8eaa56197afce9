-- uses: m15_bars
SELECT * FROM m15_bars WHERE decision_time::TIME BETWEEN '10:00' AND '16:30'
