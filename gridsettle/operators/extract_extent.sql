-- uses: revision_rows
-- Earliest day and row count per extract file.
SELECT file_name, min(balance_zone) AS balance_zone, min(revision) AS revision,
       min(day) AS first_day, count(*) AS rows
FROM revision_rows GROUP BY file_name
