-- uses: hourly_settlement
-- First, last, lowest and highest hour of each chart series and pixel column, 900 columns from 2023 on.
WITH points AS (
    UNPIVOT (SELECT *, least(CAST(floor(900 * epoch(delivery_start - TIMESTAMP '2022-12-31 23:00:00')
                                        / epoch(TIMESTAMP '2024-03-31 21:00:00' - TIMESTAMP '2022-12-31 23:00:00')) AS INTEGER), 899) AS pixel
             FROM hourly_settlement WHERE delivery_start BETWEEN TIMESTAMP '2022-12-31 23:00:00' AND TIMESTAMP '2024-03-31 21:00:00')
    ON pnl_balancing_portfolio, pnl_balancing_b2b, pnl_balancing_b2c, pnl_balancing_prod, odchylka_mnozstvi, deviation_b2b,
       deviation_b2c, deviation_prod, system_imbalance, imbalance, counter_imbalance INTO NAME series VALUE value
),
ranked AS (
    SELECT *, row_number() OVER (w ORDER BY delivery_start) AS a, row_number() OVER (w ORDER BY delivery_start DESC) AS b,
           row_number() OVER (w ORDER BY value, delivery_start) AS c, row_number() OVER (w ORDER BY value DESC, delivery_start) AS d
    FROM points WINDOW w AS (PARTITION BY portfolio_id, balance_zone, series, pixel)
),
panels AS (
    SELECT panel, unnest([pnl, deviation, 'system_imbalance', 'imbalance', 'counter_imbalance']) AS series,
           unnest(['[CZK]', '[MWh]', '[MWh]', '[CZK/MWH]', '[CZK/MWH]']) AS unit
    FROM (VALUES ('portfolio', 'pnl_balancing_portfolio', 'odchylka_mnozstvi'), ('b2b', 'pnl_balancing_b2b', 'deviation_b2b'),
                 ('b2c', 'pnl_balancing_b2c', 'deviation_b2c'), ('prod', 'pnl_balancing_prod', 'deviation_prod')) AS p(panel, pnl, deviation)
)
SELECT portfolio_id, balance_zone, delivery_start, panel, series, pixel, unit, value
FROM ranked JOIN panels USING (series) WHERE 1 IN (a, b, c, d)
