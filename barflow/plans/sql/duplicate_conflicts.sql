-- uses: series_rows
SELECT symbol, timeframe, time, copies, versions, first_seq, last_seq, concat_ws(';',
        CASE WHEN a.open IS DISTINCT FROM z.open THEN 'open' END,
        CASE WHEN a.high IS DISTINCT FROM z.high THEN 'high' END,
        CASE WHEN a.low IS DISTINCT FROM z.low THEN 'low' END,
        CASE WHEN a.close IS DISTINCT FROM z.close THEN 'close' END,
        CASE WHEN a.tick_volume IS DISTINCT FROM z.tick_volume THEN 'tick_volume' END,
        CASE WHEN a.spread IS DISTINCT FROM z.spread THEN 'spread' END,
        CASE WHEN a.real_volume IS DISTINCT FROM z.real_volume THEN 'real_volume' END
    ) AS changed_columns, a.close AS first_close, z.close AS last_close
FROM (
    SELECT symbol, timeframe, time, count(*) AS copies, count(DISTINCT bar) AS versions,
        min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq,
        arg_min(bar, ingest_seq) AS a, arg_max(bar, ingest_seq) AS z
    FROM (
        SELECT *, struct_pack(open, high, low, close, tick_volume, spread, real_volume) AS bar
        FROM series_rows WHERE time IS NOT NULL
    )
    GROUP BY ALL
)
WHERE versions > 1
