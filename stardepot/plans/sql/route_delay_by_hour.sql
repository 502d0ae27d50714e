SELECT origin_airport, destination_airport, CAST((scheduled_departure // 100) % 24 AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS flights, avg(departure_delay) AS avg_departure_delay,
       avg(arrival_delay) AS avg_arrival_delay, count_if(departure_delay >= 15) / count(*) AS late_share
FROM loaded WHERE cancelled = 0 AND scheduled_departure IS NOT NULL
GROUP BY 1, 2, 3
