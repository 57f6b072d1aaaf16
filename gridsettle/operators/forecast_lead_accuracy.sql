-- uses: resolved_readings
-- Error of the forecast known 0 to 9 days before delivery, per pair and segment.
WITH u AS (
    SELECT portfolio_id, balance_zone, delivery_start, value, published_at, name LIKE 'vspot%' AS supplied,
           CASE WHEN name IN ('spotreba_a+b+ztraty', 'vspot_b2b') THEN 'b2b'
                WHEN name IN ('spotreba_c', 'vspot_b2c') THEN 'b2c'
                WHEN name IN ('vyroba_a+b+c', 'vspot_b2b_prod') THEN 'prod' END AS segment
    FROM resolved_readings WHERE delivery_start IS NOT NULL AND value IS NOT NULL
),
metered AS (
    SELECT portfolio_id, balance_zone, segment, delivery_start, max(value) AS metered
    FROM u WHERE NOT supplied AND segment IS NOT NULL GROUP BY ALL
),
leads AS (SELECT CAST(range AS INT) AS lead_days FROM range(10)),
known AS (
    SELECT portfolio_id, balance_zone, segment, delivery_start, lead_days, value AS forecast
    FROM u CROSS JOIN leads
    WHERE supplied AND epoch_us(published_at) <= epoch_us(delivery_start) - lead_days * 86400000000
    QUALIFY row_number() OVER (PARTITION BY portfolio_id, balance_zone, segment, delivery_start, lead_days
                               ORDER BY published_at DESC, value DESC) = 1
)
SELECT m.portfolio_id, m.balance_zone, m.segment, l.lead_days, count(*) AS metered_hours,
       count(forecast) AS forecast_hours, avg(abs(forecast - metered)) AS mae, avg(forecast - metered) AS bias
FROM metered m CROSS JOIN leads l
LEFT JOIN known k USING (portfolio_id, balance_zone, segment, delivery_start, lead_days)
GROUP BY ALL
