SELECT CAST(bit_count(grouping(year, quarter, month, day)) AS INTEGER) AS level, year, quarter, month, day,
       CAST(count(*) AS BIGINT) AS flights, avg(departure_delay) AS avg_departure_delay,
       avg(arrival_delay) AS avg_arrival_delay, CAST(sum(cancelled) AS BIGINT) AS cancelled,
       sum(cancelled) / count(*) AS cancellation_rate
FROM (SELECT *, CAST((month - 1) // 3 + 1 AS INTEGER) AS quarter FROM loaded)
GROUP BY ROLLUP (year, quarter, month, day)
