-- uses: revision_rows
-- System imbalance catalog: one row per zone and revision file, plus current per zone.
WITH pairs AS (
    SELECT DISTINCT balance_zone, revision AS type FROM revision_rows WHERE balance_zone IS NOT NULL
    UNION
    SELECT DISTINCT balance_zone, 'current' AS type FROM revision_rows WHERE balance_zone IS NOT NULL
)
SELECT md5('system_imbalance' || balance_zone || balance_zone || '' || type || 'OTE' || 'H') AS id,
       'systemova_odchylka_mwh' AS source_id, 'system_imbalance' AS name, balance_zone,
       balance_zone AS subzone, '' AS class, type, 'OTE' AS source, 'Mwh' AS unit, 'H' AS granularity
FROM pairs
