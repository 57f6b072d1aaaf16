-- uses: revision_rows
-- Local days of extract files whose rows do not match the day's 23, 24 or 25 hours.
WITH per_hour AS (
    SELECT file_name, day, hour, count(*) AS n FROM revision_rows GROUP BY ALL
),
per_day AS (
    SELECT file_name, day, sum(n) AS rows,
           CAST((epoch(timezone('Europe/Prague', CAST(day + 1 AS TIMESTAMP)))
                 - epoch(timezone('Europe/Prague', CAST(day AS TIMESTAMP)))) / 3600 AS INTEGER) AS expected,
           list(hour) FILTER (WHERE hour IS NOT NULL) AS hours,
           count(*) FILTER (WHERE hour IS NOT NULL AND n > 1) AS repeated
    FROM per_hour GROUP BY file_name, day
)
SELECT file_name, day, CAST(rows AS BIGINT) AS rows, expected,
       CAST(expected - len(list_filter(hours, lambda h: h BETWEEN 1 AND expected)) AS INTEGER) AS missing_hours,
       CAST(repeated AS INTEGER) AS repeated_hours
FROM per_day
WHERE rows <> expected OR expected - len(list_filter(hours, lambda h: h BETWEEN 1 AND expected)) > 0 OR repeated > 0
