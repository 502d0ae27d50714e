SELECT f.flight_id, al.airline_name, o.airport_name AS origin_airport, d.airport_name AS destination_airport,
       f.departure_delay, f.arrival_delay, f.distance, f.air_time
FROM fact f
LEFT JOIN dim_airlines al ON al.airline_id = f.airline_id
LEFT JOIN dim_airports o ON o.airport_id = f.airport_dep_id
LEFT JOIN dim_airports d ON d.airport_id = f.airport_arr_id
ORDER BY f.flight_id
LIMIT 100000
