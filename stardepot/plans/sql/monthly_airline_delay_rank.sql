, per AS (SELECT year, month, airline_code, count(*) AS flights, avg(departure_delay) AS avg_departure_delay
          FROM loaded GROUP BY ALL HAVING count(departure_delay) > 0)
SELECT year, month, airline_code, CAST(flights AS BIGINT) AS flights, avg_departure_delay,
       CAST(rank() OVER (PARTITION BY year, month ORDER BY avg_departure_delay DESC) AS INTEGER) AS delay_rank
FROM per
