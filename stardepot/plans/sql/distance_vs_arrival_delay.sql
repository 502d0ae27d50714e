SELECT distance, CAST(count(*) AS BIGINT) AS flights, avg(arrival_delay) AS avg_arrival_delay
FROM loaded WHERE distance IS NOT NULL GROUP BY distance
