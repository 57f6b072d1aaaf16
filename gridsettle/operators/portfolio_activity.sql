-- uses: resolved_readings
-- Active period, hours, series count and metered energy per portfolio and zone.
WITH u AS (SELECT * FROM resolved_readings WHERE delivery_start IS NOT NULL AND value IS NOT NULL),
per_hour AS (
    SELECT portfolio_id, balance_zone, delivery_start,
           max(CASE WHEN name = 'spotreba_a+b+ztraty' THEN value END) AS b2b,
           max(CASE WHEN name = 'spotreba_c' THEN value END) AS b2c
    FROM u GROUP BY 1, 2, 3
),
h AS (
    SELECT portfolio_id, balance_zone, min(delivery_start) AS first_start, max(delivery_start) AS last_start,
           count(*) AS hours, sum(coalesce(b2b, 0) + coalesce(b2c, 0)) AS metered_mwh
    FROM per_hour GROUP BY 1, 2
),
s AS (SELECT portfolio_id, balance_zone, count(DISTINCT id) AS series FROM u GROUP BY 1, 2)
SELECT portfolio_id, balance_zone, first_start, last_start, hours, series, metered_mwh
FROM h JOIN s USING (portfolio_id, balance_zone)
