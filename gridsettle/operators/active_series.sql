-- uses: resolved_readings
-- Distinct active series and portfolios per zone and local month (exact counts).
SELECT balance_zone, last_day(CAST(timezone('Europe/Prague', timezone('UTC', delivery_start)) AS DATE)) AS month_end,
       count(DISTINCT id) AS series, count(DISTINCT portfolio_id) AS portfolios, count(*) AS readings
FROM resolved_readings WHERE delivery_start IS NOT NULL AND value IS NOT NULL
GROUP BY 1, 2
