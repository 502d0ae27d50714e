SELECT airline_code, CAST(count(*) AS BIGINT) AS flights, CAST(count(air_system_delay) AS BIGINT) AS flights_with_causes,
       COALESCE(sum(air_system_delay), 0) AS air_system_minutes, COALESCE(sum(security_delay), 0) AS security_minutes,
       COALESCE(sum(airline_delay), 0) AS airline_minutes, COALESCE(sum(late_aircraft_delay), 0) AS late_aircraft_minutes,
       COALESCE(sum(weather_delay), 0) AS weather_minutes
FROM loaded WHERE cancelled = 0 GROUP BY airline_code
