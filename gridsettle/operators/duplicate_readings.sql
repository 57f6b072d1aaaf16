-- uses: series_readings
-- Series-hour pairs with two or more usable readings.
SELECT family, id, delivery_start, count(*) AS readings, count(DISTINCT value) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value, min(published_at) AS first_published,
       max(published_at) AS last_published
FROM series_readings WHERE delivery_start IS NOT NULL AND value IS NOT NULL
GROUP BY family, id, delivery_start HAVING count(*) >= 2
