-- uses: latest_bars
WITH runs AS (
    SELECT symbol, timeframe, spread, island, count(*) AS length
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY time)
            - row_number() OVER (PARTITION BY symbol, timeframe, spread ORDER BY time) AS island
        FROM latest_bars WHERE spread IS NOT NULL
    )
    GROUP BY ALL
)
SELECT symbol, timeframe, sum(length)::BIGINT AS bars, count(DISTINCT spread) AS distinct_spreads,
    first(spread ORDER BY frequency DESC, spread) AS modal_spread,
    max(frequency) / sum(length) AS modal_share, count(*) - 1 AS changes,
    max(length) AS longest_run
FROM (SELECT *, sum(length) OVER (PARTITION BY symbol, timeframe, spread) AS frequency FROM runs)
GROUP BY ALL
