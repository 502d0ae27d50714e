SELECT flight_id, year, month, date_id, airport_dep_id, airport_arr_id, airline_id, departure_delay, arrival_delay,
       distance, air_time, weather_delay, airline_delay, cancelled, nb_vols
FROM fact WHERE year = 2024 AND month = 2
