SELECT record_id, airline_code, origin_airport, destination_airport, bad_airline, bad_origin, bad_destination
FROM marked WHERE bad_airline OR bad_origin OR bad_destination
