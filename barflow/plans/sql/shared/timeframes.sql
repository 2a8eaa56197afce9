-- The known timeframes and their widths in minutes.
SELECT * FROM (VALUES ('D1', 1440), ('H4', 240), ('H1', 60), ('M30', 30), ('M15', 15), ('M5', 5))
    AS known (timeframe, width)
