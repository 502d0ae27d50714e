SELECT CAST(CASE grouping(airline_code, year, month) WHEN 0 THEN 0 WHEN 3 THEN 1 WHEN 4 THEN 2 ELSE 3 END AS INTEGER) AS level,
       airline_code, year, month, CAST(count(*) AS BIGINT) AS flights, avg(departure_delay) AS avg_departure_delay,
       avg(arrival_delay) AS avg_arrival_delay, CAST(sum(cancelled) AS BIGINT) AS cancelled,
       sum(cancelled) / count(*) AS cancellation_rate
FROM loaded GROUP BY GROUPING SETS ((airline_code, year, month), (airline_code), (year, month), ())
