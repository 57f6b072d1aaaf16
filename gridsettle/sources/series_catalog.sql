-- Both catalogs as one typed series catalog.
SELECT 'price' AS family, nullif(trim(id), '') AS id, nullif(trim(name), '') AS name,
       regexp_replace(nullif(trim(name), ''), '_V[0-9]+$', '') AS base_name,
       nullif(trim(balance_zone), '') AS balance_zone, nullif(trim(commodity), '') AS commodity,
       CASE WHEN regexp_matches(name, '_V[0-9]+$') THEN regexp_extract(name, '_(V[0-9]+)$', 1) END AS type,
       CAST(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC' AS TIMESTAMP) AS updated_at,
       CAST(NULL AS BIGINT) AS portfolio_id
FROM price_catalog
UNION ALL
SELECT 'portfolio', nullif(trim(id), ''), nullif(trim(name), ''), nullif(trim(name), ''),
       nullif(trim(balance_zone), ''), nullif(trim(commodity), ''), nullif(trim(type), ''),
       CAST(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC' AS TIMESTAMP),
       CAST(portfolio_id AS BIGINT)
FROM portfolio_catalog
