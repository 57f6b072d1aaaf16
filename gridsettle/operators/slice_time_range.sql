-- uses: hourly_settlement
-- Hourly rows from 2023-01-01 00:00+01:00 to 2023-01-31 00:00+01:00, both inclusive.
SELECT * FROM hourly_settlement
WHERE delivery_start BETWEEN TIMESTAMP '2022-12-31 23:00:00' AND TIMESTAMP '2023-01-30 23:00:00'
