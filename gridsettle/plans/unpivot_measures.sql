-- uses: hourly_index
-- Stamped extract rows as long (file, instant, source column, value) rows, missing values dropped.
SELECT file_name, delivery_start, 'systemova_odchylka_mwh' AS source_id, value
FROM hourly_index WHERE value IS NOT NULL
