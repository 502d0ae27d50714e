, legs AS (SELECT DISTINCT * FROM aircraft_legs)
, connections AS (
  SELECT b.origin_airport AS airport, CASE
    WHEN a.departed_at IS NULL OR b.departed_at IS NULL OR a.landed_airport <> a.destination_airport THEN 'broken'
    WHEN a.landed_airport IS NULL OR a.arrived_at IS NULL THEN 'unclear'
    WHEN b.departed_at < a.arrived_at + INTERVAL 30 MINUTES THEN 'missed' ELSE 'made' END AS outcome
  FROM legs a JOIN legs b ON b.origin_airport = a.destination_airport
   AND b.scheduled_departure_at BETWEEN a.scheduled_arrival_at + INTERVAL 45 MINUTES AND a.scheduled_arrival_at + INTERVAL 180 MINUTES
   AND b.destination_airport <> a.origin_airport AND coalesce(a.aircraft_id <> b.aircraft_id, true)
)
SELECT airport, count(*) AS connections, count(*) FILTER (outcome = 'broken') AS broken, count(*) FILTER (outcome = 'unclear') AS unclear,
       count(*) FILTER (outcome = 'missed') AS missed, count(*) FILTER (outcome = 'made') AS made
FROM connections GROUP BY airport
