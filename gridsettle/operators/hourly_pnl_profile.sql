-- uses: hourly_settlement
-- Mean portfolio P&L by local clock hour per pair.
SELECT portfolio_id, balance_zone, CAST(hour(timezone('Europe/Prague', timezone('UTC', delivery_start))) AS INTEGER) AS hour_of_day,
       avg(pnl_balancing_portfolio) AS avg_pnl, avg(odchylka_mnozstvi) AS avg_deviation, count(*) AS hours
FROM hourly_settlement GROUP BY 1, 2, 3
