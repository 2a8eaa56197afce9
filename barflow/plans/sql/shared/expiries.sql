-- The Wednesdays nearest the 15th of even months.
SELECT date::DATE AS expiry_date
FROM generate_series(DATE '1969-12-01', DATE '2100-03-01', INTERVAL 1 DAY) AS days (date)
WHERE month(date) % 2 = 0 AND isodow(date) = 3 AND abs(day(date) - 15) <= 3
