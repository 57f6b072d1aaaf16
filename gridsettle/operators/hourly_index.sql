-- uses: revision_rows
-- Positional stamping: row i of a file (by line_no) is local midnight of the
-- file's earliest day plus i elapsed hours.
SELECT file_name, line_no, balance_zone, revision,
       CAST(to_timestamp(epoch(timezone('Europe/Prague', CAST(first_day AS TIMESTAMP))) + position * 3600)
            AT TIME ZONE 'UTC' AS TIMESTAMP) AS delivery_start,
       value
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS position,
           min(day) OVER (PARTITION BY file_name) AS first_day
    FROM revision_rows
)
