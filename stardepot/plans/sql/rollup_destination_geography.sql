SELECT CAST(bit_count(grouping(a.country, a.state, a.city, a.iata_code)) AS INTEGER) AS level,
       a.country, a.state, a.city, a.iata_code,
       CAST(count(*) AS BIGINT) AS flights, avg(l.departure_delay) AS avg_departure_delay,
       avg(l.arrival_delay) AS avg_arrival_delay, CAST(sum(l.cancelled) AS BIGINT) AS cancelled,
       sum(l.cancelled) / count(*) AS cancellation_rate
FROM loaded l JOIN airfields a ON a.iata_code = l.destination_airport
GROUP BY ROLLUP (a.country, a.state, a.city, a.iata_code)
