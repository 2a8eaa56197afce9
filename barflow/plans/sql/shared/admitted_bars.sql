-- Delivered bars of listed symbols that the store lacks.
-- uses: first_delivered
SELECT * FROM first_delivered SEMI JOIN instruments USING (symbol)
ANTI JOIN raw_bars USING (symbol, timeframe, time)
