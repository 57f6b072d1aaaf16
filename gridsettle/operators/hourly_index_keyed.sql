-- uses: revision_rows
-- Keyed stamping: local midnight of the row's day plus hour - 1 elapsed hours.
SELECT file_name, line_no, balance_zone, revision,
       CAST(to_timestamp(epoch(timezone('Europe/Prague', CAST(day AS TIMESTAMP))) + (hour - 1) * 3600)
            AT TIME ZONE 'UTC' AS TIMESTAMP) AS delivery_start,
       value
FROM revision_rows
