-- All price and portfolio readings in one typed long table.
SELECT 'price' AS family, id,
       CAST(CASE WHEN regexp_matches(delivery_start, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$')
                 THEN try_strptime(delivery_start, '%Y-%m-%d %H:%M:%S%z')
                 WHEN regexp_matches(delivery_start, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                 THEN try_strptime(delivery_start || '+00:00', '%Y-%m-%d %H:%M:%S%z') END AT TIME ZONE 'UTC' AS TIMESTAMP)
           AS delivery_start,
       CASE WHEN isnan(CAST(value AS DOUBLE)) THEN NULL ELSE CAST(value AS DOUBLE) END AS value,
       CAST(published_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS published_at
FROM price_readings
UNION ALL
SELECT 'portfolio' AS family, id,
       CAST(CASE WHEN regexp_matches(delivery_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$')
                 THEN try_strptime(delivery_datetime, '%Y-%m-%d %H:%M:%S%z')
                 WHEN regexp_matches(delivery_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                 THEN try_strptime(delivery_datetime || '+00:00', '%Y-%m-%d %H:%M:%S%z') END AT TIME ZONE 'UTC' AS TIMESTAMP)
           AS delivery_start,
       CASE WHEN trim(value) IS NULL OR lower(trim(value)) IN ('', 'nan', 'na', 'null') THEN NULL
            WHEN regexp_matches(replace(trim(value), ',', '.'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
            THEN TRY_CAST(replace(trim(value), ',', '.') AS DOUBLE) END AS value,
       CAST(published_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS published_at
FROM portfolio_readings
