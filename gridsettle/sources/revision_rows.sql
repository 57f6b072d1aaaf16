-- Typed rows of the raw extracts: zone and revision from the file name,
-- day.month.year days, decimal-comma values with missing texts as NULL.
SELECT
    file_name,
    line_no,
    CASE WHEN regexp_matches(file_name, '^sysimb_([a-z0-9]+)_v([0-9]+)[.]csv$')
         THEN 'ZN_' || upper(regexp_extract(file_name, '^sysimb_([a-z0-9]+)_v([0-9]+)[.]csv$', 1)) END AS balance_zone,
    CASE WHEN regexp_matches(file_name, '^sysimb_([a-z0-9]+)_v([0-9]+)[.]csv$')
         THEN 'V' || regexp_extract(file_name, '^sysimb_([a-z0-9]+)_v([0-9]+)[.]csv$', 2)
         ELSE file_name END AS revision,
    CAST(try_strptime(den, '%d.%m.%Y') AS DATE) AS day,
    CAST(hodina AS INTEGER) AS hour,
    CASE WHEN trim(systemova_odchylka_mwh) IS NULL
              OR lower(trim(systemova_odchylka_mwh)) IN ('', 'nan', 'na', 'null') THEN NULL
         WHEN regexp_matches(replace(trim(systemova_odchylka_mwh), ',', '.'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
         THEN TRY_CAST(replace(trim(systemova_odchylka_mwh), ',', '.') AS DOUBLE) END AS value
FROM imbalance_extracts
