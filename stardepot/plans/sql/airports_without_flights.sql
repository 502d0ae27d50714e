SELECT iata_code, airport_name, latitude IS NOT NULL AND longitude IS NOT NULL AS has_coordinates
FROM dim_airports
WHERE iata_code NOT IN (SELECT origin_airport FROM loaded UNION SELECT destination_airport FROM loaded)
