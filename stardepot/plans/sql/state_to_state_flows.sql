SELECT o.country AS origin_country, o.state AS origin_state, d.country AS destination_country, d.state AS destination_state,
       CAST(count(*) AS BIGINT) AS flights, avg(l.arrival_delay) AS avg_arrival_delay,
       sum(l.cancelled) / count(*) AS cancellation_rate
FROM loaded l JOIN airfields o ON o.iata_code = l.origin_airport JOIN airfields d ON d.iata_code = l.destination_airport
GROUP BY ALL
