SELECT origin_airport, destination_airport, CAST(count(*) AS BIGINT) AS flights,
       avg(departure_delay) AS avg_departure_delay, avg(arrival_delay) AS avg_arrival_delay,
       CAST(sum(cancelled) AS BIGINT) AS cancelled, sum(cancelled) / count(*) AS cancellation_rate,
       avg(distance) AS avg_distance
FROM loaded GROUP BY origin_airport, destination_airport
