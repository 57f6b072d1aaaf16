-- uses: hourly_settlement
-- Forecast error per pair, segment and month.
WITH s AS (
    SELECT portfolio_id, balance_zone, last_day(CAST(timezone('Europe/Prague', timezone('UTC', delivery_start)) AS DATE)) AS month_end, 'b2b' AS segment, deviation_b2b AS dev, metering_b2b AS met FROM hourly_settlement
    UNION ALL SELECT portfolio_id, balance_zone, last_day(CAST(timezone('Europe/Prague', timezone('UTC', delivery_start)) AS DATE)), 'b2c', deviation_b2c, metering_b2c FROM hourly_settlement
    UNION ALL SELECT portfolio_id, balance_zone, last_day(CAST(timezone('Europe/Prague', timezone('UTC', delivery_start)) AS DATE)), 'prod', deviation_prod, metering_prod FROM hourly_settlement
)
SELECT portfolio_id, balance_zone, segment, month_end, avg(abs(dev)) AS mae, avg(dev) AS bias, sum(met) AS metered,
       CASE WHEN sum(met) <> 0 THEN sum(abs(dev)) / sum(met) END AS wape, count(*) AS hours
FROM s GROUP BY 1, 2, 3, 4
