-- uses: series_readings, selected_series
-- Typed portfolio readings of the selected series with catalog attributes; repeats and missing values kept.
SELECT r.id, c.portfolio_id, c.name, c.type, c.balance_zone, r.delivery_start, r.value, r.published_at
FROM series_readings r JOIN selected_series c ON c.id = r.id AND c.family = 'portfolio'
WHERE r.family = 'portfolio'
