-- uses: hourly_settlement
-- Monthly P&L per pair over local months, months between first and last as 0.
WITH sums AS (
    SELECT portfolio_id, balance_zone,
           last_day(CAST(timezone('Europe/Prague', timezone('UTC', delivery_start)) AS DATE)) AS month_end,
           sum(pnl_balancing_b2b) AS pnl_balancing_b2b, sum(pnl_balancing_b2c) AS pnl_balancing_b2c,
           sum(pnl_balancing_prod) AS pnl_balancing_prod, sum(pnl_balancing_portfolio) AS pnl_balancing_portfolio
    FROM hourly_settlement GROUP BY 1, 2, 3
),
spine AS (
    SELECT portfolio_id, balance_zone,
           last_day(CAST(unnest(generate_series(date_trunc('month', min(month_end)), date_trunc('month', max(month_end)),
                                                INTERVAL 1 MONTH)) AS DATE)) AS month_end
    FROM sums GROUP BY 1, 2
)
SELECT s.portfolio_id, s.balance_zone, s.month_end,
       coalesce(m.pnl_balancing_b2b, 0.0) AS pnl_balancing_b2b, coalesce(m.pnl_balancing_b2c, 0.0) AS pnl_balancing_b2c,
       coalesce(m.pnl_balancing_prod, 0.0) AS pnl_balancing_prod,
       coalesce(m.pnl_balancing_portfolio, 0.0) AS pnl_balancing_portfolio
FROM spine s LEFT JOIN sums m USING (portfolio_id, balance_zone, month_end)
