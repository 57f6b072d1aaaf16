-- uses: hourly_index, current_revision, market_catalog
-- Stored market readings: every revision file plus the derived current series.
WITH rows AS (
    SELECT balance_zone, revision AS type, delivery_start, value FROM hourly_index
    WHERE value IS NOT NULL AND balance_zone IS NOT NULL
    UNION ALL
    SELECT balance_zone, 'current' AS type, delivery_start, system_imbalance AS value FROM current_revision
)
SELECT c.id, r.balance_zone, r.type, r.delivery_start, r.value
FROM rows r JOIN market_catalog c USING (balance_zone, type)
