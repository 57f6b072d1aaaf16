-- uses: prepare_market_data
-- Market readings as written text: local time with offset, shortest decimal with a comma.
SELECT id,
       strftime(timezone('Europe/Prague', timezone('UTC', delivery_start)), '%Y-%m-%d %H:%M:%S')
       || CASE WHEN epoch(timezone('Europe/Prague', timezone('UTC', delivery_start))) - epoch(timezone('UTC', delivery_start)) = 7200
               THEN '+02:00' ELSE '+01:00' END AS delivery_start,
       replace(regexp_replace(CAST(value AS VARCHAR), '\.0$', ''), '.', ',') AS value
FROM prepare_market_data
