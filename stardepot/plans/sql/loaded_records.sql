-- Shared steps of the flight load in plain SQL, over tables carriers, airfields
-- and flight_records: conformed -> kept (deduplicated) -> marked -> loaded.
WITH conformed AS (
  SELECT record_id, timezone('UTC', received_at) AS received_at, year, month, day, day_of_week,
         airline_code, flight_number, tail_number, origin_airport, destination_airport, scheduled_departure,
         CASE WHEN isnan(departure_time) THEN NULL ELSE departure_time END AS departure_time,
         CASE WHEN isnan(departure_delay) THEN NULL ELSE departure_delay END AS departure_delay,
         CASE WHEN isnan(taxi_out) THEN NULL ELSE taxi_out END AS taxi_out,
         CASE WHEN isnan(wheels_off) THEN NULL ELSE wheels_off END AS wheels_off,
         CASE WHEN isnan(scheduled_time) THEN NULL ELSE scheduled_time END AS scheduled_time,
         CASE WHEN isnan(elapsed_time) THEN NULL ELSE elapsed_time END AS elapsed_time,
         CASE WHEN isnan(air_time) THEN NULL ELSE air_time END AS air_time,
         CASE WHEN isnan(distance) THEN NULL ELSE distance END AS distance,
         CASE WHEN isnan(wheels_on) THEN NULL ELSE wheels_on END AS wheels_on,
         CASE WHEN isnan(taxi_in) THEN NULL ELSE taxi_in END AS taxi_in,
         scheduled_arrival,
         CASE WHEN isnan(arrival_time) THEN NULL ELSE arrival_time END AS arrival_time,
         CASE WHEN isnan(arrival_delay) THEN NULL ELSE arrival_delay END AS arrival_delay,
         CAST(COALESCE(diverted, 0) AS INTEGER) AS diverted,
         CAST(COALESCE(cancelled, 0) AS INTEGER) AS cancelled,
         cancellation_reason,
         CASE WHEN isnan(air_system_delay) THEN NULL ELSE air_system_delay END AS air_system_delay,
         CASE WHEN isnan(security_delay) THEN NULL ELSE security_delay END AS security_delay,
         CASE WHEN isnan(airline_delay) THEN NULL ELSE airline_delay END AS airline_delay,
         CASE WHEN isnan(late_aircraft_delay) THEN NULL ELSE late_aircraft_delay END AS late_aircraft_delay,
         CASE WHEN isnan(weather_delay) THEN NULL ELSE weather_delay END AS weather_delay
  FROM flight_records
),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY year, month, day, airline_code, flight_number, origin_airport, destination_airport
           ORDER BY record_id) AS key_rank,
         min(record_id) OVER (
           PARTITION BY year, month, day, airline_code, flight_number, origin_airport, destination_airport
         ) AS kept_record_id
  FROM conformed
),
kept AS (
  SELECT * EXCLUDE (key_rank, kept_record_id) FROM ranked WHERE key_rank = 1
),
marked AS (
  SELECT k.*,
         NOT EXISTS (SELECT 1 FROM carriers c WHERE c.iata_code = k.airline_code) AS bad_airline,
         NOT EXISTS (SELECT 1 FROM airfields a WHERE a.iata_code = k.origin_airport) AS bad_origin,
         NOT EXISTS (SELECT 1 FROM airfields a WHERE a.iata_code = k.destination_airport) AS bad_destination
  FROM kept k
),
loaded AS (
  SELECT * REPLACE (
           CASE WHEN cancelled = 0 THEN COALESCE(departure_delay, 0) ELSE departure_delay END AS departure_delay,
           CASE WHEN cancelled = 0 THEN COALESCE(arrival_delay, 0) ELSE arrival_delay END AS arrival_delay,
           CASE WHEN cancelled = 0 THEN COALESCE(air_time, 0) ELSE air_time END AS air_time,
           CASE WHEN cancelled = 0 THEN COALESCE(weather_delay, 0) ELSE weather_delay END AS weather_delay,
           CASE WHEN cancelled = 0 THEN COALESCE(airline_delay, 0) ELSE airline_delay END AS airline_delay)
  FROM (SELECT * EXCLUDE (bad_airline, bad_origin, bad_destination) FROM marked
        WHERE NOT (bad_airline OR bad_origin OR bad_destination))
),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY year, month, day) AS INTEGER) AS date_id, year,
         CAST((month - 1) // 3 + 1 AS INTEGER) AS quarter, month,
         ['January','February','March','April','May','June','July','August','September','October',
          'November','December'][month] AS month_name,
         CAST(weekofyear(make_date(year, month, day)) AS INTEGER) AS week, day, day_of_week,
         ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][day_of_week] AS day_name,
         day_of_week IN (6, 7) AS is_weekend
  FROM (SELECT DISTINCT year, month, day, day_of_week FROM conformed)
),
dim_airlines AS (
  SELECT CAST(row_number() OVER (ORDER BY iata_code, airline_name) AS INTEGER) AS airline_id, iata_code, airline_name
  FROM carriers
),
dim_airports AS (
  SELECT CAST(row_number() OVER (ORDER BY iata_code) AS INTEGER) AS airport_id,
         iata_code, airport_name, city, state, country,
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
         CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude
  FROM airfields
),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY l.record_id) AS BIGINT) AS flight_id, d.date_id,
         dep.airport_id AS airport_dep_id, arr.airport_id AS airport_arr_id, al.airline_id,
         l.departure_delay, l.arrival_delay, l.distance, l.air_time, l.weather_delay, l.airline_delay,
         l.cancelled, 1 AS nb_vols, d.year, d.month
  FROM loaded l
  JOIN dim_date d ON d.year = l.year AND d.month = l.month AND d.day = l.day
  JOIN dim_airlines al ON al.iata_code = l.airline_code
  JOIN dim_airports dep ON dep.iata_code = l.origin_airport
  JOIN dim_airports arr ON arr.iata_code = l.destination_airport
)
