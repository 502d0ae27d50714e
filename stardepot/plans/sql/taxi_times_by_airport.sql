, o AS (SELECT origin_airport AS airport, count(*) AS departures, avg(taxi_out) AS avg_taxi_out FROM loaded GROUP BY 1),
i AS (SELECT destination_airport AS airport, count(*) AS arrivals, avg(taxi_in) AS avg_taxi_in FROM loaded GROUP BY 1)
SELECT COALESCE(o.airport, i.airport) AS airport, CAST(COALESCE(o.departures, 0) AS BIGINT) AS departures, o.avg_taxi_out,
       CAST(COALESCE(i.arrivals, 0) AS BIGINT) AS arrivals, i.avg_taxi_in
FROM o FULL OUTER JOIN i ON o.airport = i.airport
