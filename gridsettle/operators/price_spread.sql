-- uses: zone_price_hours
-- Monthly statistics of final imbalance and counter prices per zone.
SELECT balance_zone, last_day(CAST(timezone('Europe/Prague', timezone('UTC', delivery_start)) AS DATE)) AS month_end,
       avg(imbalance) AS avg_imbalance, avg(counter_imbalance) AS avg_counter,
       count(*) FILTER (WHERE imbalance IS NOT NULL AND counter_imbalance IS NOT NULL) AS both_hours,
       avg(imbalance - counter_imbalance) AS avg_spread,
       count(*) FILTER (WHERE imbalance < 0) AS negative_hours
FROM zone_price_hours GROUP BY 1, 2
