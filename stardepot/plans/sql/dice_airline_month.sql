, pick AS (SELECT airline_code FROM loaded GROUP BY airline_code ORDER BY count(*) DESC, airline_code LIMIT 3)
SELECT airline_code, year, month, CAST(count(*) AS BIGINT) AS flights, avg(departure_delay) AS avg_departure_delay,
       avg(arrival_delay) AS avg_arrival_delay, CAST(sum(cancelled) AS BIGINT) AS cancelled,
       sum(cancelled) / count(*) AS cancellation_rate
FROM loaded WHERE airline_code IN (SELECT airline_code FROM pick) AND month IN (1, 2, 12)
GROUP BY airline_code, year, month
