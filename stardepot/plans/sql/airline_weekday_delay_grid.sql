SELECT airline_code,
       avg(departure_delay) FILTER (WHERE day_of_week = 1) AS mon, avg(departure_delay) FILTER (WHERE day_of_week = 2) AS tue,
       avg(departure_delay) FILTER (WHERE day_of_week = 3) AS wed, avg(departure_delay) FILTER (WHERE day_of_week = 4) AS thu,
       avg(departure_delay) FILTER (WHERE day_of_week = 5) AS fri, avg(departure_delay) FILTER (WHERE day_of_week = 6) AS sat,
       avg(departure_delay) FILTER (WHERE day_of_week = 7) AS sun
FROM loaded GROUP BY airline_code
