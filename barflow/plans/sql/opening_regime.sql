-- uses: m5_bars
WITH hours AS (
    SELECT symbol, date, count(*) AS bars, max(high) AS range_high, min(low) AS range_low,
        arg_min(open, time) AS first_open, arg_max(close, time) AS last_close,
        sqrt(sum((close / open - 1) ^ 2)) AS volatility, avg(spread) AS spread_mean,
        sum(if(real_volume > 0, real_volume, 0))::BIGINT AS volume
    FROM m5_bars WHERE hour(clock) = 9 GROUP BY ALL
)
SELECT symbol, date, bars, range_high, range_low, sign(last_close - first_open)::INT AS direction,
    first_open - (
        SELECT arg_max(close, time) FROM m5_bars AS earlier
        WHERE earlier.symbol = hours.symbol AND earlier.date < hours.date
    ) AS opening_gap,
    volatility, spread_mean, volume,
    volume / nullif(avg(volume) OVER recent, 0) AS relative_volume
FROM hours
WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
