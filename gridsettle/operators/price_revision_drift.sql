-- uses: series_readings
-- Distance of price revisions V0 and V1 from V2 per zone, base series and local month.
WITH r AS (
    SELECT c.balance_zone, regexp_replace(c.name, '_V[0-9]+$', '') AS base, regexp_extract(c.name, '_(V[0-9]+)$', 1) AS revision,
           s.delivery_start, s.value
    FROM series_readings s JOIN price_catalog c ON c.id = s.id
    WHERE s.family = 'price' AND s.value IS NOT NULL AND s.delivery_start IS NOT NULL AND c.commodity = 'EE'
      AND regexp_matches(c.name, '^(imbalance|counter_imbalance)_V[012]$')
),
h AS (
    SELECT balance_zone, base, delivery_start,
           max(CASE WHEN revision = 'V0' THEN value END) AS v0, max(CASE WHEN revision = 'V1' THEN value END) AS v1,
           max(CASE WHEN revision = 'V2' THEN value END) AS v2,
           last_day(CAST(timezone('Europe/Prague', timezone('UTC', delivery_start)) AS DATE)) AS month_end
    FROM r GROUP BY 1, 2, 3
),
p AS (
    SELECT balance_zone, base, 'V0' AS revision, month_end, v0 AS v, v2 FROM h
    UNION ALL SELECT balance_zone, base, 'V1', month_end, v1, v2 FROM h
)
SELECT balance_zone, base, revision, month_end, count(*) AS hours, avg(abs(v - v2)) AS mean_abs_diff,
       max(abs(v - v2)) AS max_abs_diff
FROM p WHERE v IS NOT NULL AND v2 IS NOT NULL GROUP BY 1, 2, 3, 4
