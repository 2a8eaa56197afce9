-- uses: closed_trades
SELECT trade_id, scenario, (points * point_value * contracts)::DECIMAL(28, 4) AS gross_pnl,
    (fixed * contracts)::DECIMAL(28, 4) AS fixed_cost,
    (2 * slippage * point_value * contracts)::DECIMAL(28, 4) AS slippage_cost,
    (gross_pnl - fixed_cost - slippage_cost)::DECIMAL(28, 4) AS net_pnl,
    (((fixed + 2 * slippage * point_value) * 100)::BIGINT + (500 * point_value)::BIGINT - 1)
        // (500 * point_value)::BIGINT * 5 AS breakeven_points
FROM closed_trades, (VALUES
    ('optimistic', 1.00, 5), ('base', 1.00, 10), ('approval', 2.00, 20),
    ('platform', 3.50, 20), ('forced_close', 18.00, 20), ('platform_forced_close', 19.50, 20)
) AS scenarios (scenario, fixed, slippage)
