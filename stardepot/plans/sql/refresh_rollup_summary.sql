SELECT year, month, day_of_week IN (6, 7) AS is_weekend, airline_code, origin_airport, destination_airport,
       count(*) AS flights, CAST(sum(cancelled) AS BIGINT) AS cancelled,
       count(departure_delay) AS departure_delays, sum(departure_delay) AS sum_departure_delay,
       count(arrival_delay) AS arrival_delays, sum(arrival_delay) AS sum_arrival_delay
FROM loaded GROUP BY ALL
