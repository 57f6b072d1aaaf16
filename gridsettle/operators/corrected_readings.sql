-- Portfolio readings after the latest notice of each series and instant, as raw rows.
WITH notices AS (
    SELECT notice_id, id, action, value, issued_at, delivery_datetime,
           CASE WHEN regexp_matches(delivery_datetime, '[+-][0-9]{2}:[0-9]{2}$') THEN try_strptime(delivery_datetime, '%Y-%m-%d %H:%M:%S%z')
                ELSE try_strptime(delivery_datetime || '+00:00', '%Y-%m-%d %H:%M:%S%z') END AS moment
    FROM reading_corrections
),
latest AS (
    SELECT * FROM notices WHERE moment IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, moment ORDER BY issued_at DESC, notice_id DESC) = 1
)
SELECT r.id, r.delivery_datetime, r.value, r.published_at
FROM portfolio_readings r LEFT JOIN latest n ON n.id = r.id AND n.moment =
     CASE WHEN regexp_matches(r.delivery_datetime, '[+-][0-9]{2}:[0-9]{2}$') THEN try_strptime(r.delivery_datetime, '%Y-%m-%d %H:%M:%S%z')
          ELSE try_strptime(r.delivery_datetime || '+00:00', '%Y-%m-%d %H:%M:%S%z') END
WHERE n.id IS NULL OR r.published_at > n.issued_at
UNION ALL
SELECT id, delivery_datetime, value, issued_at FROM latest WHERE action = 'correct'
