SELECT c.iata_code, c.airline_name, CAST(count(*) AS BIGINT) AS flights, CAST(sum(l.cancelled) AS BIGINT) AS cancelled,
       sum(l.cancelled) / count(*) AS cancellation_rate
FROM loaded l JOIN carriers c ON c.iata_code = l.airline_code GROUP BY ALL
