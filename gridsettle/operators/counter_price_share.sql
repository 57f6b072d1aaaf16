-- uses: hourly_settlement
-- Share of deviation volume settled at the counter price per pair and month.
WITH legs AS (
    SELECT portfolio_id, balance_zone, last_day(CAST(timezone('Europe/Prague', timezone('UTC', delivery_start)) AS DATE)) AS month_end,
           (CASE WHEN kladna_odchylka_mnozstvi <> 0 AND sign(kladna_odchylka_mnozstvi) <> sign(system_imbalance)
                 THEN abs(kladna_odchylka_mnozstvi) ELSE 0 END)
           + (CASE WHEN zaporna_odchylka_mnozstvi <> 0 AND sign(zaporna_odchylka_mnozstvi) <> sign(system_imbalance)
                   THEN abs(zaporna_odchylka_mnozstvi) ELSE 0 END) AS c,
           abs(kladna_odchylka_mnozstvi) + abs(zaporna_odchylka_mnozstvi) AS v
    FROM hourly_settlement
)
SELECT portfolio_id, balance_zone, month_end, sum(c) AS counter_volume, sum(v) AS volume,
       CASE WHEN sum(v) <> 0 THEN sum(c) / sum(v) END AS share
FROM legs GROUP BY 1, 2, 3
