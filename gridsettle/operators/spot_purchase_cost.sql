-- uses: hourly_settlement, series_readings
-- Day-ahead cost of each segment's forecast volume per pair and month, beside its balancing P&L.
WITH price AS (
    SELECT c.balance_zone, r.delivery_start, max(r.value) AS price
    FROM series_readings r JOIN price_catalog c ON c.id = r.id
    WHERE r.family = 'price' AND c.commodity = 'EE' AND c.name = 'day_ahead' AND r.value IS NOT NULL GROUP BY 1, 2
),
h AS (
    SELECT h.*, price, last_day(CAST(timezone('Europe/Prague', timezone('UTC', delivery_start)) AS DATE)) AS month_end
    FROM hourly_settlement h LEFT JOIN price USING (balance_zone, delivery_start)
),
s AS (
    SELECT portfolio_id, balance_zone, 'b2b' AS segment, month_end, price, vspot_b2b AS v, pnl_balancing_b2b AS pnl FROM h
    UNION ALL SELECT portfolio_id, balance_zone, 'b2c', month_end, price, vspot_b2c, pnl_balancing_b2c FROM h
    UNION ALL SELECT portfolio_id, balance_zone, 'prod', month_end, price, vspot_prod, pnl_balancing_prod FROM h
),
m AS (
    SELECT portfolio_id, balance_zone, segment, month_end, coalesce(sum(v) FILTER (WHERE price IS NOT NULL), 0) AS volume,
           coalesce(sum(v * price), 0) AS cost, avg(price) AS market_price, count(*) - count(price) AS unpriced_hours,
           sum(pnl) AS pnl
    FROM s GROUP BY 1, 2, 3, 4
)
SELECT portfolio_id, balance_zone, segment, month_end, volume, cost,
       CASE WHEN volume <> 0 THEN cost / volume END AS paid_price, market_price, unpriced_hours, pnl FROM m
