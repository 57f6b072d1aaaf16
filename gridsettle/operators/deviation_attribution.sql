-- uses: imbalance_unit_cost
-- Month-on-month change of portfolio P&L split into a volume and a price effect.
SELECT portfolio_id, balance_zone, month_end, pnl, pnl0 AS previous_pnl, pnl - pnl0 + 0.0 AS change,
       (volume - vol0) * cost0 + 0.0 AS volume_effect, volume * (unit_cost - cost0) + 0.0 AS price_effect
FROM (
    SELECT *, lag(pnl) OVER w AS pnl0, lag(volume) OVER w AS vol0, lag(unit_cost) OVER w AS cost0
    FROM imbalance_unit_cost
    WINDOW w AS (PARTITION BY portfolio_id, balance_zone ORDER BY month_end)
)
