SELECT a.iata_code, a.airport_name, a.city, a.state, a.latitude, a.longitude,
       CAST(count(*) AS BIGINT) AS departures, avg(l.departure_delay) AS avg_departure_delay
FROM loaded l JOIN dim_airports a ON a.iata_code = l.origin_airport GROUP BY ALL
