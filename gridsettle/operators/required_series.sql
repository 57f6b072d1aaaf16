-- uses: resolved_readings
-- Portfolio-zone pairs lacking a required series in the retention window.
WITH pairs AS (
    SELECT DISTINCT CAST(portfolio_id AS BIGINT) AS portfolio_id, balance_zone FROM portfolio_catalog
    WHERE commodity IN ('EE') AND type IN ('Aktualni', 'prediction')
      AND name IN ('spotreba_a+b+ztraty', 'vspot_b2b', 'spotreba_c', 'vspot_b2c', 'vyroba_a+b+c', 'vspot_b2b_prod',
                   'kladna_odchylka_mnozstvi', 'zaporna_odchylka_mnozstvi')
),
present AS (
    SELECT portfolio_id, balance_zone, list(DISTINCT name) AS names FROM resolved_readings
    WHERE value IS NOT NULL AND delivery_start BETWEEN TIMESTAMP '2022-12-31 23:00:00' AND TIMESTAMP '2024-03-31 21:00:00'
    GROUP BY 1, 2
),
checked AS (
    SELECT p.portfolio_id, p.balance_zone, coalesce(r.names, []) AS names
    FROM pairs p LEFT JOIN present r USING (portfolio_id, balance_zone)
)
SELECT portfolio_id, balance_zone,
       list_sort(list_filter(['spotreba_a+b+ztraty', 'vspot_b2b', 'spotreba_c', 'vspot_b2c', 'vyroba_a+b+c',
                              'vspot_b2b_prod', 'kladna_odchylka_mnozstvi', 'zaporna_odchylka_mnozstvi'],
                             lambda n: NOT list_contains(names, n))) AS missing,
       CAST(len(names) AS INTEGER) AS present
FROM checked WHERE len(names) < 8
