-- uses: hourly_settlement
-- P&L per pair and local day.
SELECT portfolio_id, balance_zone, CAST(timezone('Europe/Prague', timezone('UTC', delivery_start)) AS DATE) AS day,
       sum(pnl_balancing_b2b) AS pnl_balancing_b2b, sum(pnl_balancing_b2c) AS pnl_balancing_b2c,
       sum(pnl_balancing_prod) AS pnl_balancing_prod, sum(pnl_balancing_portfolio) AS pnl_balancing_portfolio,
       count(*) AS hours
FROM hourly_settlement GROUP BY 1, 2, 3
