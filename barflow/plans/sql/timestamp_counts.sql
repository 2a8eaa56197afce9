-- uses: series_rows
SELECT symbol, timeframe, count(*) AS rows, count(time) AS valid_time_rows,
    count(*) - count(DISTINCT time) - (count(*) > count(time))::INT AS duplicate_time_rows,
    count(DISTINCT time) AS normalized_unique_time_rows
FROM series_rows GROUP BY ALL
