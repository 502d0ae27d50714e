SELECT make_date(year, month, day) AS flight_date, CAST(count(*) AS BIGINT) AS flights,
       CAST(sum(cancelled) AS BIGINT) AS cancelled, avg(departure_delay) AS avg_departure_delay
FROM loaded GROUP BY year, month, day
