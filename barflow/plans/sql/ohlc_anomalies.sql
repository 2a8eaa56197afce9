-- uses: series_rows
SELECT symbol, timeframe, count(*) FILTER (high < low) AS high_low_anomalies,
    count(*) FILTER (high < open OR high < close) AS high_price_anomalies,
    count(*) FILTER (low > open OR low > close) AS low_price_anomalies,
    count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS non_positive_price_rows
FROM series_rows GROUP BY ALL
