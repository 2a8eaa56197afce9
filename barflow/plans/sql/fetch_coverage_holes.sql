WITH spans AS (
    SELECT DISTINCT symbol, timeframe, batch_id, range_start, range_end, rates IS NULL AS failed
    FROM rate_batches WHERE range_end > range_start
), pieces AS (
    SELECT symbol, timeframe, cut AS lo,
        lead(cut) OVER (PARTITION BY symbol, timeframe ORDER BY cut) AS hi
    FROM (SELECT DISTINCT symbol, timeframe, unnest([range_start, range_end]) AS cut FROM spans)
), lost AS (
    SELECT symbol, timeframe, lo, hi, list(batch_id) AS batches
    FROM pieces JOIN spans USING (symbol, timeframe)
    WHERE range_start <= lo AND hi <= range_end GROUP BY ALL HAVING bool_and(failed)
)
SELECT symbol, timeframe, min(lo) AS hole_start, max(hi) AS hole_end,
    list_unique(flatten(list(batches)))::BIGINT AS failed_batches
FROM (
    SELECT *, hi - sum(hi - lo) OVER (PARTITION BY symbol, timeframe ORDER BY lo) AS island
    FROM lost
)
GROUP BY symbol, timeframe, island
