, d AS (SELECT year, make_date(year, month, day) AS flight_date, count(*) AS flights FROM loaded GROUP BY year, month, day)
SELECT flight_date, CAST(flights AS BIGINT) AS flights,
       CAST(sum(flights) OVER (PARTITION BY year ORDER BY flight_date) AS BIGINT) AS year_to_date
FROM d
