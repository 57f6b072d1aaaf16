-- uses: hourly_index
-- Revisions side by side per zone and instant, with the best-available value.
SELECT balance_zone, delivery_start,
       max(CASE WHEN revision = 'V0' THEN value END) AS value_v0,
       max(CASE WHEN revision = 'V1' THEN value END) AS value_v1,
       max(CASE WHEN revision = 'V2' THEN value END) AS value_v2,
       coalesce(max(CASE WHEN revision = 'V2' THEN value END), max(CASE WHEN revision = 'V1' THEN value END),
                max(CASE WHEN revision = 'V0' THEN value END)) AS current
FROM hourly_index WHERE balance_zone IS NOT NULL AND delivery_start IS NOT NULL
GROUP BY balance_zone, delivery_start
