-- uses: revision_rows
-- Extract rows that pass validation, stamped from their own day and hour.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, day, hour ORDER BY line_no) AS nth,
           CAST((epoch(timezone('Europe/Prague', CAST(day + 1 AS TIMESTAMP)))
                 - epoch(timezone('Europe/Prague', CAST(day AS TIMESTAMP)))) / 3600 AS INTEGER) AS day_hours
    FROM revision_rows
)
SELECT file_name, line_no, balance_zone, revision, day, hour, value,
       CAST(to_timestamp(epoch(timezone('Europe/Prague', CAST(day AS TIMESTAMP))) + (hour - 1) * 3600)
            AT TIME ZONE 'UTC' AS TIMESTAMP) AS delivery_start
FROM r
WHERE regexp_matches(file_name, '^sysimb_([a-z0-9]+)_v([0-9]+)[.]csv$') AND day IS NOT NULL
  AND hour IS NOT NULL AND hour BETWEEN 1 AND day_hours AND nth = 1
