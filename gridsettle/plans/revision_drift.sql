-- uses: revision_matrix
-- Distance of V0 and V1 from V2 per zone and local month.
WITH m AS (
    SELECT *, last_day(CAST(timezone('Europe/Prague', timezone('UTC', delivery_start)) AS DATE)) AS month_end
    FROM revision_matrix
),
pairs AS (
    SELECT balance_zone, month_end, 'V0' AS revision, value_v0 AS v, value_v2 AS f FROM m
    UNION ALL
    SELECT balance_zone, month_end, 'V1' AS revision, value_v1 AS v, value_v2 AS f FROM m
)
SELECT balance_zone, month_end, revision, count(*) AS hours, avg(v - f) AS mean_diff,
       avg(abs(v - f)) AS mean_abs_diff, max(abs(v - f)) AS max_abs_diff,
       count(*) FILTER (WHERE sign(v) <> sign(f)) AS sign_flips
FROM pairs WHERE v IS NOT NULL AND f IS NOT NULL
GROUP BY balance_zone, month_end, revision
