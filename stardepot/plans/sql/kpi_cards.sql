SELECT (SELECT CAST(count(*) AS BIGINT) FROM conformed) AS raw_flights,
       CAST(count(*) AS BIGINT) AS flights, avg(departure_delay) AS avg_departure_delay,
       avg(cancelled) AS cancellation_rate, CAST(count(DISTINCT airline_code) AS BIGINT) AS airlines,
       (SELECT CAST(count(DISTINCT a) AS BIGINT) FROM (SELECT origin_airport AS a FROM loaded UNION ALL SELECT destination_airport FROM loaded)) AS airports,
       (SELECT CAST(count(*) AS BIGINT) FROM carriers) AS airlines_listed,
       (SELECT CAST(count(*) AS BIGINT) FROM airfields) AS airports_listed
FROM loaded
