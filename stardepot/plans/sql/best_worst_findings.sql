, per AS (SELECT c.airline_name AS member, count(*) AS flights, avg(l.departure_delay) AS dep
          FROM loaded l JOIN carriers c ON c.iata_code = l.airline_code GROUP BY ALL),
mon AS (SELECT printf('%04d-%02d', year, month) AS member, sum(cancelled) / count(*) AS rate FROM loaded GROUP BY year, month),
wd AS (SELECT ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][day_of_week] AS member,
              avg(departure_delay) AS dep FROM loaded GROUP BY day_of_week)
(SELECT 'most_flights_airline' AS finding, member, CAST(flights AS DOUBLE) AS value FROM per ORDER BY flights DESC, member LIMIT 1)
UNION ALL (SELECT 'highest_departure_delay_airline', member, dep FROM per WHERE dep IS NOT NULL ORDER BY dep DESC, member LIMIT 1)
UNION ALL (SELECT 'lowest_departure_delay_airline', member, dep FROM per WHERE dep IS NOT NULL ORDER BY dep ASC, member LIMIT 1)
UNION ALL (SELECT 'highest_cancellation_month', member, rate FROM mon WHERE rate IS NOT NULL ORDER BY rate DESC, member LIMIT 1)
UNION ALL (SELECT 'lowest_cancellation_month', member, rate FROM mon WHERE rate IS NOT NULL ORDER BY rate ASC, member LIMIT 1)
UNION ALL (SELECT 'highest_delay_weekday', member, dep FROM wd WHERE dep IS NOT NULL ORDER BY dep DESC, member LIMIT 1)
