, dep AS (SELECT origin_airport AS code, count(*) AS n, sum(cancelled) AS cx FROM loaded GROUP BY 1),
arr AS (SELECT destination_airport AS code, count(*) AS n FROM loaded GROUP BY 1)
SELECT a.iata_code, a.airport_name, CAST(COALESCE(dep.n, 0) AS BIGINT) AS departures,
       CAST(COALESCE(arr.n, 0) AS BIGINT) AS arrivals, CAST(COALESCE(dep.n, 0) + COALESCE(arr.n, 0) AS BIGINT) AS movements,
       CAST(COALESCE(dep.cx, 0) AS BIGINT) AS cancelled_departures
FROM airfields a LEFT JOIN dep ON dep.code = a.iata_code LEFT JOIN arr ON arr.code = a.iata_code
