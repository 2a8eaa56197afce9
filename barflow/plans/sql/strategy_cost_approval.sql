-- uses: closed_trades
SELECT strategy, symbol, count(*) AS trades,
    sum(contracts * ((points - 10) * point_value - 1.00 - fee))::DECIMAL(28, 4) AS net_optimistic,
    sum(contracts * ((points - 20) * point_value - 1.00 - fee))::DECIMAL(28, 4) AS net_base,
    sum(net)::DECIMAL(28, 4) AS net_approval, count(*) FILTER (net > 0) AS approval_wins,
    CASE WHEN net_approval > 0 THEN 'approved'
        WHEN net_optimistic > 0 OR net_base > 0 THEN 'rejected_cost_sensitive'
        ELSE 'rejected' END AS verdict
FROM closed_trades GROUP BY strategy, symbol
