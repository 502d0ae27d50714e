, operated AS (SELECT * FROM loaded WHERE cancelled = 0)
, places AS (
  SELECT a.airline_code, a.origin_airport, a.year, a.month, avg(b.departure_delay) AS peer_delay
  FROM (SELECT DISTINCT airline_code, origin_airport, year, month FROM operated) a
  JOIN operated b ON b.origin_airport = a.origin_airport AND b.year = a.year AND b.month = a.month AND b.airline_code <> a.airline_code
  GROUP BY ALL
)
SELECT c.iata_code, c.airline_name, count(*) AS flights, avg(o.departure_delay) AS avg_departure_delay, avg(p.peer_delay) AS peer_avg_departure_delay
FROM operated o JOIN places p USING (airline_code, origin_airport, year, month) JOIN carriers c ON c.iata_code = o.airline_code
GROUP BY ALL
