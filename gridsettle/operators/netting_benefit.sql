-- uses: monthly_pnl
-- Portfolio P&L against the sum of segment P&Ls.
SELECT portfolio_id, balance_zone, month_end,
       pnl_balancing_b2b + pnl_balancing_b2c + pnl_balancing_prod AS segments_sum,
       pnl_balancing_portfolio AS portfolio,
       pnl_balancing_portfolio - (pnl_balancing_b2b + pnl_balancing_b2c + pnl_balancing_prod) + 0.0 AS benefit
FROM monthly_pnl
