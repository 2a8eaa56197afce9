-- Raw rows of known timeframes, with NaN as null and both clocks.
-- uses: timeframes
SELECT * REPLACE (
        if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
        if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close
    ),
    make_timestamp(time * 1000000) AS clock,
    timezone('America/Sao_Paulo', to_timestamp(time)) AS audit_clock
FROM raw_bars JOIN timeframes USING (timeframe)
