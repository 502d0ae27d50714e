, source_columns AS (SELECT * EXCLUDE (received_at, year, month, day, airline_code, flight_number, origin_airport, destination_airport) FROM conformed)
, resent AS (
  SELECT min(record_id) AS first_id, max(record_id) AS last_id FROM conformed
  GROUP BY year, month, day, airline_code, flight_number, origin_airport, destination_airport
  HAVING min(record_id) < max(record_id)
), texts AS (
  SELECT DISTINCT record_id, CAST(COLUMNS(* EXCLUDE (record_id)) AS VARCHAR) FROM source_columns
), cells AS (
  SELECT * FROM texts UNPIVOT INCLUDE NULLS (v FOR column_name IN (* EXCLUDE (record_id)))
)
SELECT a.column_name, count(*) AS resent_flights,
       count(*) FILTER (a.v IS DISTINCT FROM b.v) AS changed,
       count(*) FILTER (a.v IS NULL AND b.v IS NOT NULL) AS filled_later,
       count(*) FILTER (a.v IS NOT NULL AND b.v IS NULL) AS emptied_later
FROM resent JOIN cells a ON a.record_id = first_id JOIN cells b ON b.record_id = last_id AND b.column_name = a.column_name
GROUP BY a.column_name
