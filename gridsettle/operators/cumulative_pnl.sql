-- uses: monthly_pnl
-- Running total of monthly portfolio P&L per pair.
SELECT portfolio_id, balance_zone, month_end, pnl_balancing_portfolio AS monthly,
       sum(pnl_balancing_portfolio) OVER (PARTITION BY portfolio_id, balance_zone ORDER BY month_end
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM monthly_pnl
