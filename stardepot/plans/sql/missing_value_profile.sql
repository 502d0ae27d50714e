, counts AS (
  SELECT count(*) AS total, unnest([
    {'c': 'year', 'p': 1, 'n': count_if(year IS NULL)},
    {'c': 'month', 'p': 2, 'n': count_if(month IS NULL)},
    {'c': 'day', 'p': 3, 'n': count_if(day IS NULL)},
    {'c': 'day_of_week', 'p': 4, 'n': count_if(day_of_week IS NULL)},
    {'c': 'airline_code', 'p': 5, 'n': count_if(airline_code IS NULL)},
    {'c': 'flight_number', 'p': 6, 'n': count_if(flight_number IS NULL)},
    {'c': 'tail_number', 'p': 7, 'n': count_if(tail_number IS NULL)},
    {'c': 'origin_airport', 'p': 8, 'n': count_if(origin_airport IS NULL)},
    {'c': 'destination_airport', 'p': 9, 'n': count_if(destination_airport IS NULL)},
    {'c': 'scheduled_departure', 'p': 10, 'n': count_if(scheduled_departure IS NULL)},
    {'c': 'departure_time', 'p': 11, 'n': count_if(departure_time IS NULL)},
    {'c': 'departure_delay', 'p': 12, 'n': count_if(departure_delay IS NULL)},
    {'c': 'taxi_out', 'p': 13, 'n': count_if(taxi_out IS NULL)},
    {'c': 'wheels_off', 'p': 14, 'n': count_if(wheels_off IS NULL)},
    {'c': 'scheduled_time', 'p': 15, 'n': count_if(scheduled_time IS NULL)},
    {'c': 'elapsed_time', 'p': 16, 'n': count_if(elapsed_time IS NULL)},
    {'c': 'air_time', 'p': 17, 'n': count_if(air_time IS NULL)},
    {'c': 'distance', 'p': 18, 'n': count_if(distance IS NULL)},
    {'c': 'wheels_on', 'p': 19, 'n': count_if(wheels_on IS NULL)},
    {'c': 'taxi_in', 'p': 20, 'n': count_if(taxi_in IS NULL)},
    {'c': 'scheduled_arrival', 'p': 21, 'n': count_if(scheduled_arrival IS NULL)},
    {'c': 'arrival_time', 'p': 22, 'n': count_if(arrival_time IS NULL)},
    {'c': 'arrival_delay', 'p': 23, 'n': count_if(arrival_delay IS NULL)},
    {'c': 'diverted', 'p': 24, 'n': count_if(diverted IS NULL)},
    {'c': 'cancelled', 'p': 25, 'n': count_if(cancelled IS NULL)},
    {'c': 'cancellation_reason', 'p': 26, 'n': count_if(cancellation_reason IS NULL)},
    {'c': 'air_system_delay', 'p': 27, 'n': count_if(air_system_delay IS NULL)},
    {'c': 'security_delay', 'p': 28, 'n': count_if(security_delay IS NULL)},
    {'c': 'airline_delay', 'p': 29, 'n': count_if(airline_delay IS NULL)},
    {'c': 'late_aircraft_delay', 'p': 30, 'n': count_if(late_aircraft_delay IS NULL)},
    {'c': 'weather_delay', 'p': 31, 'n': count_if(weather_delay IS NULL)}
  ]) AS r
  FROM conformed
)
SELECT r.c AS column_name, CAST(r.p AS INTEGER) AS position, CAST(r.n AS BIGINT) AS missing_count,
       round_even(CAST(r.n AS DOUBLE) / total * 100.0 * 100.0, 0) / 100.0 AS missing_pct
FROM counts WHERE r.n > 0
