-- uses: monthly_pnl
-- Portfolio P&L of the monthly table as chart rows.
SELECT portfolio_id, balance_zone, month_end, 'pnl_balancing_portfolio' AS series, pnl_balancing_portfolio AS value
FROM monthly_pnl
