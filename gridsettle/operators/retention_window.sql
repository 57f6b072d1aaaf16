-- uses: series_readings
-- Readings from 2023-01-01 00:00+01:00 to 2024-03-31 23:00+02:00, both inclusive.
SELECT * FROM series_readings
WHERE delivery_start BETWEEN TIMESTAMP '2022-12-31 23:00:00' AND TIMESTAMP '2024-03-31 21:00:00'
