-- uses: series_readings
-- Readings whose id has no row in its family's catalog, per id.
SELECT r.family, r.id, count(*) AS readings, min(r.delivery_start) AS first_start, max(r.delivery_start) AS last_start
FROM series_readings r
WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT 'price' AS family, id FROM price_catalog UNION ALL
                   SELECT 'portfolio' AS family, id FROM portfolio_catalog) c
    WHERE c.family = r.family AND c.id = r.id)
GROUP BY r.family, r.id
