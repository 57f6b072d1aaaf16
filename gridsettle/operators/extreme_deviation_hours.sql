-- uses: hourly_settlement
-- Ten hours of largest absolute net deviation per pair.
SELECT portfolio_id, balance_zone, CAST(rank AS INTEGER) AS rank, delivery_start, odchylka_mnozstvi, system_imbalance,
       pnl_balancing_portfolio FROM (
    SELECT *, row_number() OVER (PARTITION BY portfolio_id, balance_zone
                                 ORDER BY abs(odchylka_mnozstvi) DESC, delivery_start) AS rank
    FROM hourly_settlement
) WHERE rank <= 10
