-- uses: closed_trades, shown_setups
WITH claimed AS (
    SELECT closed_trades.*,
        CASE WHEN setup IN ('breakout', 'pullback', 'other') THEN setup ELSE 'unknown' END AS claim
    FROM closed_trades LEFT JOIN (SELECT DISTINCT * FROM trade_setups) USING (trade_id)
)
SELECT strategy, claim AS setup, shown.setup IS NOT DISTINCT FROM claim AS confirmed,
    count(*) AS trades, count(*) FILTER (net > 0) AS wins, sum(net)::DECIMAL(28, 4) AS net_pnl
FROM claimed LEFT JOIN shown_setups AS shown
    ON shown.symbol = claimed.symbol AND decision_time = signal_time AND shown.side = claimed.side
GROUP BY ALL
