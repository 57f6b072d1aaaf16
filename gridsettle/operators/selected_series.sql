-- Price and portfolio series that settlement uses.
SELECT 'price' AS family, id, name, CAST(NULL AS VARCHAR) AS type, balance_zone, CAST(NULL AS BIGINT) AS portfolio_id
FROM price_catalog WHERE commodity IN ('EE') AND name IN ('imbalance', 'counter_imbalance')
UNION ALL
SELECT 'portfolio', id, name, type, balance_zone, CAST(portfolio_id AS BIGINT)
FROM portfolio_catalog
WHERE commodity IN ('EE') AND type IN ('Aktualni', 'prediction')
  AND name IN ('spotreba_a+b+ztraty', 'vspot_b2b', 'spotreba_c', 'vspot_b2c', 'vyroba_a+b+c', 'vspot_b2b_prod',
               'kladna_odchylka_mnozstvi', 'zaporna_odchylka_mnozstvi')
