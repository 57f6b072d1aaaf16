-- uses: series_readings, current_revision
-- Candidate portfolio hours and how many lack the system imbalance or any price, per pair and month.
WITH b AS (SELECT TIMESTAMP '2022-12-31 23:00:00' AS lo, TIMESTAMP '2024-03-31 21:00:00' AS hi),
cand AS (
    SELECT DISTINCT CAST(c.portfolio_id AS BIGINT) AS portfolio_id, c.balance_zone, r.delivery_start
    FROM series_readings r JOIN portfolio_catalog c ON c.id = r.id, b
    WHERE r.family = 'portfolio' AND r.value IS NOT NULL AND r.delivery_start BETWEEN b.lo AND b.hi
      AND c.commodity IN ('EE') AND c.type IN ('Aktualni', 'prediction')
      AND c.name IN ('spotreba_a+b+ztraty', 'vspot_b2b', 'spotreba_c', 'vspot_b2c', 'vyroba_a+b+c', 'vspot_b2b_prod',
                     'kladna_odchylka_mnozstvi', 'zaporna_odchylka_mnozstvi')
),
price AS (
    SELECT DISTINCT c.balance_zone, r.delivery_start
    FROM series_readings r JOIN price_catalog c ON c.id = r.id, b
    WHERE r.family = 'price' AND r.value IS NOT NULL AND r.delivery_start BETWEEN b.lo AND b.hi
      AND c.commodity IN ('EE') AND c.name IN ('imbalance', 'counter_imbalance')
),
f AS (
    SELECT c.*, m.balance_zone IS NULL AS no_market, p.balance_zone IS NULL AS no_price
    FROM cand c
    LEFT JOIN current_revision m ON m.balance_zone = c.balance_zone AND m.delivery_start = c.delivery_start
    LEFT JOIN price p ON p.balance_zone = c.balance_zone AND p.delivery_start = c.delivery_start
)
SELECT portfolio_id, balance_zone, last_day(CAST(timezone('Europe/Prague', timezone('UTC', delivery_start)) AS DATE)) AS month_end, count(*) AS candidates,
       count(*) FILTER (WHERE no_market) AS no_market, count(*) FILTER (WHERE no_price) AS no_price,
       count(*) FILTER (WHERE NOT no_market AND NOT no_price) AS settled
FROM f GROUP BY 1, 2, 3
