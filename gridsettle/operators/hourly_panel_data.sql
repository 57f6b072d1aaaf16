-- uses: slice_time_range
-- Chart rows of the portfolio and b2c panels over the default range.
SELECT portfolio_id, balance_zone, delivery_start, p.panel, p.series, p.unit,
       CASE p.series WHEN 'pnl_balancing_portfolio' THEN pnl_balancing_portfolio WHEN 'odchylka_mnozstvi' THEN odchylka_mnozstvi
                     WHEN 'system_imbalance' THEN system_imbalance WHEN 'imbalance' THEN imbalance
                     WHEN 'counter_imbalance' THEN counter_imbalance WHEN 'pnl_balancing_b2c' THEN pnl_balancing_b2c
                     WHEN 'deviation_b2c' THEN deviation_b2c END AS value
FROM slice_time_range, (VALUES
    ('portfolio', 'pnl_balancing_portfolio', '[CZK]'), ('portfolio', 'odchylka_mnozstvi', '[MWh]'),
    ('portfolio', 'system_imbalance', '[MWh]'), ('portfolio', 'imbalance', '[CZK/MWH]'),
    ('portfolio', 'counter_imbalance', '[CZK/MWH]'),
    ('b2c', 'pnl_balancing_b2c', '[CZK]'), ('b2c', 'deviation_b2c', '[MWh]'), ('b2c', 'system_imbalance', '[MWh]'),
    ('b2c', 'imbalance', '[CZK/MWH]'), ('b2c', 'counter_imbalance', '[CZK/MWH]')) AS p(panel, series, unit)
