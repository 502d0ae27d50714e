SELECT record_id, kept_record_id, year, month, day, airline_code, flight_number, origin_airport, destination_airport
FROM ranked WHERE key_rank > 1
