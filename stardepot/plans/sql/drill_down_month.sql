SELECT day, any_value(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][day_of_week]) AS day_name,
       any_value(day_of_week IN (6, 7)) AS is_weekend,
       CAST(count(*) AS BIGINT) AS flights, avg(departure_delay) AS avg_departure_delay,
       avg(arrival_delay) AS avg_arrival_delay, CAST(sum(cancelled) AS BIGINT) AS cancelled,
       sum(cancelled) / count(*) AS cancellation_rate
FROM loaded WHERE year = 2024 AND month = 2 GROUP BY day
