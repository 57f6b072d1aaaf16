-- uses: series_readings
-- Publication delay per family, series type and local delivery month.
WITH typed AS (
    SELECT r.*, coalesce(CASE WHEN regexp_matches(c.name, '_V[0-9]+$') THEN regexp_extract(c.name, '_(V[0-9]+)$', 1) END,
                         'final') AS type
    FROM series_readings r JOIN price_catalog c ON c.id = r.id WHERE r.family = 'price'
    UNION ALL
    SELECT r.*, c.type FROM series_readings r JOIN portfolio_catalog c ON c.id = r.id WHERE r.family = 'portfolio'
),
d AS (
    SELECT family, type, last_day(CAST(timezone('Europe/Prague', timezone('UTC', delivery_start)) AS DATE)) AS month_end,
           (epoch_us(published_at) - epoch_us(delivery_start)) / 3600000000.0 AS delay
    FROM typed WHERE delivery_start IS NOT NULL
)
SELECT family, type, month_end, count(*) AS readings, avg(delay) AS mean_delay, max(delay) AS max_delay,
       count(*) FILTER (WHERE delay > 720) AS over_30_days, count(*) FILTER (WHERE delay < 0) AS early
FROM d GROUP BY 1, 2, 3
