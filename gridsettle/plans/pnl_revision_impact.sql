-- uses: hourly_settlement, hourly_index
-- Monthly portfolio P&L on current system imbalance against revision V0.
WITH v0 AS (
    SELECT balance_zone, delivery_start, max(value) AS v0 FROM hourly_index WHERE revision = 'V0' GROUP BY 1, 2
),
h AS (
    SELECT h.*, coalesce(v0.v0, 0) AS s0 FROM hourly_settlement h LEFT JOIN v0 USING (balance_zone, delivery_start)
),
p AS (
    SELECT *, (kladna_odchylka_mnozstvi * CASE WHEN sign(kladna_odchylka_mnozstvi) = sign(s0) THEN imbalance ELSE counter_imbalance END + 0.0)
              + (zaporna_odchylka_mnozstvi * CASE WHEN sign(zaporna_odchylka_mnozstvi) = sign(s0) THEN imbalance ELSE counter_imbalance END + 0.0)
              + 0.0 AS pnl0
    FROM h
)
SELECT portfolio_id, balance_zone, last_day(CAST(timezone('Europe/Prague', timezone('UTC', delivery_start)) AS DATE)) AS month_end, sum(pnl_balancing_portfolio) AS pnl_current, sum(pnl0) AS pnl_v0,
       sum(pnl_balancing_portfolio) - sum(pnl0) + 0.0 AS impact,
       count(*) FILTER (WHERE pnl_balancing_portfolio <> pnl0) AS changed_hours
FROM p GROUP BY 1, 2, 3
