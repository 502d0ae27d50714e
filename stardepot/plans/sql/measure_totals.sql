SELECT CAST(count(*) AS BIGINT) AS flights,
       sum(departure_delay) AS sum_departure_delay, avg(departure_delay) AS avg_departure_delay,
       sum(arrival_delay) AS sum_arrival_delay, avg(arrival_delay) AS avg_arrival_delay,
       sum(distance) AS sum_distance, avg(distance) AS avg_distance,
       sum(air_time) AS sum_air_time, avg(air_time) AS avg_air_time,
       sum(weather_delay) AS sum_weather_delay, avg(weather_delay) AS avg_weather_delay,
       sum(airline_delay) AS sum_airline_delay, avg(airline_delay) AS avg_airline_delay,
       CAST(sum(cancelled) AS BIGINT) AS cancelled,
       sum(cancelled) / NULLIF(count(*), 0) AS cancellation_rate
FROM loaded
