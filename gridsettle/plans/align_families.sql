-- uses: hourly_settlement
-- The eleven aligned hourly inputs of settlement.
SELECT portfolio_id, balance_zone, delivery_start, system_imbalance, imbalance, counter_imbalance,
       vspot_b2b, vspot_b2c, vspot_prod, metering_b2b, metering_b2c, metering_prod,
       kladna_odchylka_mnozstvi, zaporna_odchylka_mnozstvi
FROM hourly_settlement
