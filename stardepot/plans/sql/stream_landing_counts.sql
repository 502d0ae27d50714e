SELECT date_trunc('hour', received_at) AS window_start, date_trunc('hour', received_at) + INTERVAL 1 HOUR AS window_end,
       airline_code, CAST(count(*) AS BIGINT) AS records
FROM conformed GROUP BY ALL
