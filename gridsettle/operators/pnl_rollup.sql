-- uses: hourly_settlement
-- Portfolio P&L by pair and month with zone, month and grand subtotals.
WITH h AS (SELECT *, last_day(CAST(timezone('Europe/Prague', timezone('UTC', delivery_start)) AS DATE)) AS month_end FROM hourly_settlement)
SELECT 'portfolio' AS level, portfolio_id, balance_zone, month_end, sum(pnl_balancing_portfolio) AS pnl_balancing_portfolio,
       sum(odchylka_mnozstvi) AS odchylka_mnozstvi, count(*) AS hours FROM h GROUP BY 2, 3, 4
UNION ALL
SELECT 'zone', NULL, balance_zone, month_end, sum(pnl_balancing_portfolio), sum(odchylka_mnozstvi), count(*) FROM h GROUP BY 3, 4
UNION ALL
SELECT 'month', NULL, NULL, month_end, sum(pnl_balancing_portfolio), sum(odchylka_mnozstvi), count(*) FROM h GROUP BY 4
UNION ALL
SELECT 'all', NULL, NULL, NULL, sum(pnl_balancing_portfolio), sum(odchylka_mnozstvi), count(*) FROM h
