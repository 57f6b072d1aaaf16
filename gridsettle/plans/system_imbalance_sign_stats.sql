-- uses: current_revision
-- Long, short and zero hours of the current system imbalance per zone and local month.
SELECT balance_zone, last_day(CAST(timezone('Europe/Prague', timezone('UTC', delivery_start)) AS DATE)) AS month_end,
       count(*) FILTER (WHERE system_imbalance > 0) AS positive_hours,
       count(*) FILTER (WHERE system_imbalance < 0) AS negative_hours,
       count(*) FILTER (WHERE system_imbalance = 0) AS zero_hours,
       avg(system_imbalance) AS mean, min(system_imbalance) AS min, max(system_imbalance) AS max
FROM current_revision GROUP BY 1, 2
