, pick AS (SELECT origin_airport FROM loaded GROUP BY origin_airport ORDER BY count(*) DESC, origin_airport LIMIT 1)
SELECT l.airline_code, any_value(c.airline_name) AS airline_name,
       CAST(count(*) AS BIGINT) AS flights, avg(departure_delay) AS avg_departure_delay,
       avg(arrival_delay) AS avg_arrival_delay, CAST(sum(cancelled) AS BIGINT) AS cancelled,
       sum(cancelled) / count(*) AS cancellation_rate
FROM loaded l JOIN carriers c ON c.iata_code = l.airline_code
WHERE l.origin_airport = (SELECT origin_airport FROM pick) GROUP BY l.airline_code
