-- uses: current_revision, series_readings
-- Hourly settlement with the standard parameters: retention window from
-- 2023-01-01 00:00+01:00 to as_of 2024-03-31 23:00+02:00, both inclusive.
WITH bounds AS (
    SELECT TIMESTAMP '2022-12-31 23:00:00' AS lo, TIMESTAMP '2024-03-31 21:00:00' AS hi
),
prices AS (
    SELECT c.balance_zone, r.delivery_start,
           max(CASE WHEN c.name = 'imbalance' THEN r.value END) AS imbalance,
           max(CASE WHEN c.name = 'counter_imbalance' THEN r.value END) AS counter_imbalance
    FROM series_readings r JOIN price_catalog c ON c.id = r.id, bounds b
    WHERE r.family = 'price' AND r.value IS NOT NULL
      AND r.delivery_start BETWEEN b.lo AND b.hi
      AND c.commodity IN ('EE') AND c.name IN ('imbalance', 'counter_imbalance')
    GROUP BY 1, 2
),
volumes AS (
    SELECT CAST(c.portfolio_id AS BIGINT) AS portfolio_id, c.balance_zone, r.delivery_start,
           max(CASE WHEN c.name = 'vspot_b2b' THEN r.value END) AS vspot_b2b,
           max(CASE WHEN c.name = 'vspot_b2c' THEN r.value END) AS vspot_b2c,
           max(CASE WHEN c.name = 'vspot_b2b_prod' THEN r.value END) AS vspot_prod,
           max(CASE WHEN c.name = 'spotreba_a+b+ztraty' THEN r.value END) AS metering_b2b,
           max(CASE WHEN c.name = 'spotreba_c' THEN r.value END) AS metering_b2c,
           max(CASE WHEN c.name = 'vyroba_a+b+c' THEN r.value END) AS metering_prod,
           max(CASE WHEN c.name = 'kladna_odchylka_mnozstvi' THEN r.value END) AS kladna_odchylka_mnozstvi,
           max(CASE WHEN c.name = 'zaporna_odchylka_mnozstvi' THEN r.value END) AS zaporna_max
    FROM series_readings r JOIN portfolio_catalog c ON c.id = r.id, bounds b
    WHERE r.family = 'portfolio' AND r.value IS NOT NULL
      AND r.delivery_start BETWEEN b.lo AND b.hi
      AND c.commodity IN ('EE') AND c.type IN ('Aktualni', 'prediction')
      AND c.name IN ('spotreba_a+b+ztraty', 'vspot_b2b', 'spotreba_c', 'vspot_b2c', 'vyroba_a+b+c',
                     'vspot_b2b_prod', 'kladna_odchylka_mnozstvi', 'zaporna_odchylka_mnozstvi')
    GROUP BY 1, 2, 3
),
market AS (
    SELECT m.* FROM current_revision m, bounds b WHERE m.delivery_start BETWEEN b.lo AND b.hi
),
aligned AS (
    SELECT v.portfolio_id, v.balance_zone, v.delivery_start,
           coalesce(m.system_imbalance, 0) + 0.0 AS system_imbalance,
           coalesce(p.imbalance, 0) + 0.0 AS imbalance,
           coalesce(p.counter_imbalance, 0) + 0.0 AS counter_imbalance,
           coalesce(v.vspot_b2b, 0) + 0.0 AS vspot_b2b,
           coalesce(v.vspot_b2c, 0) + 0.0 AS vspot_b2c,
           coalesce(v.vspot_prod, 0) + 0.0 AS vspot_prod,
           coalesce(v.metering_b2b, 0) + 0.0 AS metering_b2b,
           coalesce(v.metering_b2c, 0) + 0.0 AS metering_b2c,
           coalesce(v.metering_prod, 0) + 0.0 AS metering_prod,
           coalesce(v.kladna_odchylka_mnozstvi, 0) + 0.0 AS kladna_odchylka_mnozstvi,
           -coalesce(v.zaporna_max, 0) + 0.0 AS zaporna_odchylka_mnozstvi
    FROM volumes v
    JOIN market m ON m.balance_zone = v.balance_zone AND m.delivery_start = v.delivery_start
    JOIN prices p ON p.balance_zone = v.balance_zone AND p.delivery_start = v.delivery_start
),
deviations AS (
    SELECT *,
           vspot_b2b - metering_b2b + 0.0 AS deviation_b2b,
           vspot_b2c - metering_b2c + 0.0 AS deviation_b2c,
           vspot_prod - metering_prod + 0.0 AS deviation_prod,
           kladna_odchylka_mnozstvi + zaporna_odchylka_mnozstvi + 0.0 AS odchylka_mnozstvi
    FROM aligned
)
SELECT portfolio_id, balance_zone, delivery_start, system_imbalance, imbalance, counter_imbalance,
       vspot_b2b, vspot_b2c, vspot_prod, metering_b2b, metering_b2c, metering_prod,
       kladna_odchylka_mnozstvi, zaporna_odchylka_mnozstvi,
       deviation_b2b, deviation_b2c, deviation_prod, odchylka_mnozstvi,
       deviation_b2b * CASE WHEN sign(deviation_b2b) = sign(system_imbalance) THEN imbalance ELSE counter_imbalance END + 0.0
           AS pnl_balancing_b2b,
       deviation_b2c * CASE WHEN sign(deviation_b2c) = sign(system_imbalance) THEN imbalance ELSE counter_imbalance END + 0.0
           AS pnl_balancing_b2c,
       deviation_prod * CASE WHEN sign(deviation_prod) = sign(system_imbalance) THEN imbalance ELSE counter_imbalance END + 0.0
           AS pnl_balancing_prod,
       (kladna_odchylka_mnozstvi * CASE WHEN sign(kladna_odchylka_mnozstvi) = sign(system_imbalance) THEN imbalance ELSE counter_imbalance END + 0.0)
       + (zaporna_odchylka_mnozstvi * CASE WHEN sign(zaporna_odchylka_mnozstvi) = sign(system_imbalance) THEN imbalance ELSE counter_imbalance END + 0.0)
       + 0.0 AS pnl_balancing_portfolio
FROM deviations
