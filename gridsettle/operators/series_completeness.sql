-- uses: series_readings
-- Share of local hours with a usable reading per portfolio series and month, empty months included.
WITH hours AS (
    SELECT DISTINCT r.id, r.delivery_start FROM series_readings r JOIN portfolio_catalog c ON c.id = r.id
    WHERE r.family = 'portfolio' AND r.delivery_start IS NOT NULL AND r.value IS NOT NULL
),
per_month AS (
    SELECT id, last_day(CAST(timezone('Europe/Prague', timezone('UTC', delivery_start)) AS DATE)) AS month_end,
           count(*) AS hours_present
    FROM hours GROUP BY 1, 2
),
spine AS (
    SELECT id, last_day(CAST(unnest(generate_series(date_trunc('month', min(month_end)),
                                                    date_trunc('month', max(month_end)), INTERVAL 1 MONTH)) AS DATE))
               AS month_end
    FROM per_month GROUP BY id
)
SELECT s.id, CAST(c.portfolio_id AS BIGINT) AS portfolio_id, c.name, c.type, s.month_end,
       CAST(coalesce(m.hours_present, 0) AS BIGINT) AS hours_present,
       CAST((epoch(timezone('Europe/Prague', CAST(s.month_end + 1 AS TIMESTAMP)))
             - epoch(timezone('Europe/Prague', CAST(date_trunc('month', s.month_end) AS TIMESTAMP)))) / 3600 AS BIGINT)
           AS hours_in_month,
       coalesce(m.hours_present, 0) / ((epoch(timezone('Europe/Prague', CAST(s.month_end + 1 AS TIMESTAMP)))
             - epoch(timezone('Europe/Prague', CAST(date_trunc('month', s.month_end) AS TIMESTAMP)))) / 3600)
           AS coverage
FROM spine s LEFT JOIN per_month m USING (id, month_end) JOIN portfolio_catalog c ON c.id = s.id
