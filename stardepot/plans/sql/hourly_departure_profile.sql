SELECT CAST((scheduled_departure // 100) % 24 AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS flights,
       avg(departure_delay) AS avg_departure_delay, sum(cancelled) / count(*) AS cancellation_rate
FROM loaded WHERE scheduled_departure IS NOT NULL GROUP BY 1
