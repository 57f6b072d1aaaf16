-- Distinct delivery time texts as instants with Prague local time and offset.
WITH t AS (
    SELECT DISTINCT delivery_datetime AS text FROM portfolio_readings
),
p AS (
    SELECT text,
           CASE WHEN regexp_matches(text, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$')
                THEN try_strptime(text, '%Y-%m-%d %H:%M:%S%z')
                WHEN regexp_matches(text, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                THEN try_strptime(text || '+00:00', '%Y-%m-%d %H:%M:%S%z') END AS ts
    FROM t
)
SELECT text, CAST(ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS delivery_start,
       timezone('Europe/Prague', ts) AS local_time,
       CASE WHEN ts IS NOT NULL THEN
           CASE WHEN epoch(timezone('Europe/Prague', ts)) - epoch(ts) = 7200 THEN '+02:00' ELSE '+01:00' END END
           AS utc_offset
FROM p
