-- uses: series_readings
-- Portfolio readings that pass validation: parsed time, non-missing value, known id.
SELECT r.id, CAST(c.portfolio_id AS BIGINT) AS portfolio_id, c.name, c.type, c.balance_zone, r.delivery_start, r.value,
       r.published_at
FROM series_readings r JOIN portfolio_catalog c ON c.id = r.id
WHERE r.family = 'portfolio' AND r.delivery_start IS NOT NULL AND r.value IS NOT NULL
