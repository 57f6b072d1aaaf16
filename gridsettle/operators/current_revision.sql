-- uses: hourly_index
-- Per zone and instant, the value of the highest revision that has one.
SELECT balance_zone, delivery_start,
       arg_max(value, CASE revision WHEN 'V0' THEN 0 WHEN 'V1' THEN 1 WHEN 'V2' THEN 2 END) AS system_imbalance
FROM hourly_index
WHERE value IS NOT NULL AND revision IN ('V0', 'V1', 'V2') AND balance_zone IS NOT NULL
GROUP BY balance_zone, delivery_start
