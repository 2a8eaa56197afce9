-- The latest stored bars, overlaid by the last delivery of listed symbols.
-- uses: latest_bars, delivered_bars
WITH stored AS (
    SELECT symbol, timeframe, time,
        struct_pack(open, high, low, close, tick_volume, spread, real_volume) AS was
    FROM latest_bars
), delivered AS (
    SELECT symbol, timeframe, time,
        struct_pack(open, high, low, close, tick_volume, spread, real_volume) AS sent
    FROM delivered_bars SEMI JOIN instruments USING (symbol)
    QUALIFY row_number()
        OVER (PARTITION BY symbol, timeframe, time ORDER BY batch_id DESC, place DESC) = 1
)
SELECT symbol, timeframe, time, unnest(coalesce(sent, was)),
    CASE WHEN was IS NULL THEN 'inserted'
        WHEN sent IS NOT NULL AND sent IS DISTINCT FROM was THEN 'updated'
        ELSE 'unchanged' END AS action
FROM stored FULL JOIN delivered USING (symbol, timeframe, time)
