-- Closed trades in listed symbols, with their points and their net at approval costs.
SELECT trade.*, point_value, (side * (exit_price - entry_price))::DECIMAL(20, 2) AS points,
    CASE WHEN exit_reason = 'forced' THEN 16.00 ELSE 0 END AS fee,
    (contracts * ((points - 40) * point_value - 2.00 - fee))::DECIMAL(28, 4) AS net
FROM (SELECT DISTINCT * FROM trade_log) AS trade JOIN instruments USING (symbol)
WHERE exit_time IS NOT NULL AND exit_price IS NOT NULL
