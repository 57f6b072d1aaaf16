-- uses: monthly_pnl
-- Ten pairs with the lowest portfolio P&L per month.
SELECT month_end, CAST(rank AS INTEGER) AS rank, portfolio_id, balance_zone, pnl_balancing_portfolio FROM (
    SELECT *, row_number() OVER (PARTITION BY month_end ORDER BY pnl_balancing_portfolio, portfolio_id, balance_zone) AS rank
    FROM monthly_pnl
) WHERE rank <= 10
