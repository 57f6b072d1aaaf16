-- uses: series_readings
-- Hourly final prices per zone, repeats resolved to their maximum, all times.
SELECT c.balance_zone, r.delivery_start,
       max(CASE WHEN c.name = 'imbalance' THEN r.value END) AS imbalance,
       max(CASE WHEN c.name = 'counter_imbalance' THEN r.value END) AS counter_imbalance,
       count(*) AS readings
FROM series_readings r
JOIN price_catalog c ON c.id = r.id
WHERE r.family = 'price' AND r.value IS NOT NULL AND r.delivery_start IS NOT NULL
  AND c.commodity IN ('EE') AND c.name IN ('imbalance', 'counter_imbalance')
GROUP BY c.balance_zone, r.delivery_start
