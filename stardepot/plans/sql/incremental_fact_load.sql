SELECT record_id, year, month, day, airline_code, flight_number, origin_airport, destination_airport,
       departure_delay, arrival_delay, distance, air_time, weather_delay, airline_delay, cancelled
FROM loaded
