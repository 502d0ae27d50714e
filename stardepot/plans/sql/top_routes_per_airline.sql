, per AS (SELECT airline_code, origin_airport, destination_airport, count(*) AS flights FROM loaded GROUP BY ALL)
SELECT airline_code, rank, origin_airport, destination_airport, flights FROM (
  SELECT airline_code, CAST(row_number() OVER (PARTITION BY airline_code ORDER BY flights DESC, origin_airport, destination_airport) AS INTEGER) AS rank,
         origin_airport, destination_airport, CAST(flights AS BIGINT) AS flights FROM per)
WHERE rank <= 5
