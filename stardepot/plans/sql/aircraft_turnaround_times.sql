, flown AS (SELECT DISTINCT * FROM aircraft_legs WHERE aircraft_id IS NOT NULL AND departed_at IS NOT NULL)
, pairs AS (
  SELECT landed_airport, arrived_at, lead(origin_airport) OVER w AS next_origin, lead(departed_at) OVER w AS next_departed
  FROM flown WINDOW w AS (PARTITION BY aircraft_id ORDER BY departed_at, leg_id)
), turnarounds AS (
  SELECT next_origin AS airport, (epoch_us(next_departed) - epoch_us(arrived_at)) / 60000000.0 AS minutes
  FROM pairs WHERE landed_airport = next_origin AND arrived_at <= next_departed
)
SELECT airport, count(*) AS turnarounds, avg(minutes) AS avg_minutes, median(minutes) AS median_minutes FROM turnarounds GROUP BY airport
