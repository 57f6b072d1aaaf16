-- uses: series_readings
-- Price readings that pass validation: parsed time, non-missing value, known id.
SELECT r.id, c.name, c.balance_zone, c.commodity, c.currency, r.delivery_start, r.value, r.published_at
FROM series_readings r JOIN price_catalog c ON c.id = r.id
WHERE r.family = 'price' AND r.delivery_start IS NOT NULL AND r.value IS NOT NULL
