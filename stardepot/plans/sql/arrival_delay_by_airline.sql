SELECT c.iata_code, c.airline_name, CAST(count(*) AS BIGINT) AS flights, avg(l.arrival_delay) AS avg_arrival_delay
FROM loaded l JOIN carriers c ON c.iata_code = l.airline_code GROUP BY ALL
