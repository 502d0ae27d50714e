, dated AS (SELECT *, make_date(year, month, day) AS d, CAST(received_at AS TIMESTAMP) AS landed FROM loaded)
, pairs AS (
  SELECT f.record_id, k.departure_delay, k.airline_code = f.airline_code AS a, k.origin_airport = f.origin_airport AS o,
         k.origin_airport = f.origin_airport AND k.destination_airport = f.destination_airport AS r
  FROM dated f JOIN dated k ON k.cancelled = 0 AND k.d BETWEEN f.d - 28 AND f.d - 1 AND k.landed < CAST(f.d AS TIMESTAMP)
   AND (k.airline_code = f.airline_code OR k.origin_airport = f.origin_airport)
)
SELECT f.record_id, count(*) FILTER (a) AS airline_flights, avg(p.departure_delay) FILTER (a) AS airline_avg_delay,
       count(*) FILTER (o) AS origin_flights, avg(p.departure_delay) FILTER (o) AS origin_avg_delay,
       count(*) FILTER (r) AS route_flights, avg(p.departure_delay) FILTER (r) AS route_avg_delay
FROM dated f LEFT JOIN pairs p ON p.record_id = f.record_id GROUP BY f.record_id
