SELECT day_of_week, ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][day_of_week] AS day_name,
       CAST(count(*) AS BIGINT) AS flights, avg(departure_delay) AS avg_departure_delay, avg(arrival_delay) AS avg_arrival_delay
FROM loaded GROUP BY day_of_week
