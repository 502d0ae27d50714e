, m AS (SELECT year, month, count(*) AS flights, sum(cancelled) AS cx FROM loaded GROUP BY year, month)
SELECT m.year, m.month, CAST(m.flights AS BIGINT) AS flights, m.cx / m.flights AS cancellation_rate,
       CAST(p.flights AS BIGINT) AS prior_flights, (m.flights - p.flights) / p.flights AS flights_change
FROM m LEFT JOIN m p ON p.year = m.year - 1 AND p.month = m.month
