SELECT month, ['January','February','March','April','May','June','July','August','September','October',
               'November','December'][month] AS month_name,
       CAST(count(*) AS BIGINT) AS flights, avg(departure_delay) AS avg_departure_delay,
       avg(arrival_delay) AS avg_arrival_delay, CAST(sum(cancelled) AS BIGINT) AS cancelled,
       sum(cancelled) / count(*) AS cancellation_rate
FROM loaded WHERE year = 2023 GROUP BY month
