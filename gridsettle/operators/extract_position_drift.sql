-- uses: hourly_index, hourly_index_keyed
-- Per file, rows whose positional stamp differs from the day-and-hour stamp.
SELECT p.file_name,
       count(*) FILTER (WHERE k.delivery_start IS NULL OR k.delivery_start <> p.delivery_start) AS differing,
       CAST(min(p.line_no) FILTER (WHERE k.delivery_start IS NULL OR k.delivery_start <> p.delivery_start) AS INTEGER)
           AS first_line,
       CAST(coalesce(max(abs(epoch(p.delivery_start) - epoch(k.delivery_start)) / 3600), 0) AS BIGINT) AS max_shift_hours
FROM hourly_index p JOIN hourly_index_keyed k USING (file_name, line_no)
GROUP BY p.file_name
