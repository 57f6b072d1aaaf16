-- uses: hourly_settlement
-- Portfolio P&L per MWh of deviation volume per pair and month.
SELECT portfolio_id, balance_zone, last_day(CAST(timezone('Europe/Prague', timezone('UTC', delivery_start)) AS DATE)) AS month_end, sum(pnl_balancing_portfolio) AS pnl,
       sum(abs(kladna_odchylka_mnozstvi) + abs(zaporna_odchylka_mnozstvi)) AS volume,
       CASE WHEN sum(abs(kladna_odchylka_mnozstvi) + abs(zaporna_odchylka_mnozstvi)) <> 0
            THEN sum(pnl_balancing_portfolio) / sum(abs(kladna_odchylka_mnozstvi) + abs(zaporna_odchylka_mnozstvi)) END
           AS unit_cost
FROM hourly_settlement GROUP BY 1, 2, 3
