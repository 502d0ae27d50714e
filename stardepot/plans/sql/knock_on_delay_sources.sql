, flown AS (
  SELECT DISTINCT *, (epoch_us(departed_at) - epoch_us(scheduled_departure_at)) / 60000000.0 AS delay,
         coalesce((epoch_us(arrived_at) - epoch_us(scheduled_arrival_at)) / 60000000.0 >= 15, false) AS late_in
  FROM aircraft_legs WHERE aircraft_id IS NOT NULL AND departed_at IS NOT NULL
), chained AS (
  SELECT *, coalesce(lag(delay >= 15 AND late_in) OVER (PARTITION BY aircraft_id ORDER BY departed_at, leg_id), false) AS knocked_on FROM flown
), traced AS (
  SELECT *, last_value(CASE WHEN NOT knocked_on THEN origin_airport END IGNORE NULLS) OVER (PARTITION BY aircraft_id ORDER BY departed_at, leg_id) AS source
  FROM chained WHERE delay >= 15
)
SELECT source AS airport, count(*) FILTER (NOT knocked_on) AS sources, count(*) FILTER (knocked_on) AS knocked_on_legs,
       coalesce(sum(delay) FILTER (knocked_on), 0) AS knocked_on_minutes
FROM traced GROUP BY source
