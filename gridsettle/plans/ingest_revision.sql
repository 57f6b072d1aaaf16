-- uses: hourly_index, market_catalog
-- Long readings of the extract file sysimb_north_v0.csv, tagged with its series id.
SELECT c.id, h.delivery_start, h.value
FROM hourly_index h JOIN market_catalog c ON c.balance_zone = h.balance_zone AND c.type = h.revision
WHERE h.file_name = 'sysimb_north_v0.csv' AND h.value IS NOT NULL
