, per AS (SELECT c.iata_code, c.airline_name, count(*) AS flights FROM loaded l JOIN carriers c ON c.iata_code = l.airline_code GROUP BY ALL)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY flights DESC, airline_name, iata_code) AS INTEGER) AS rank,
         iata_code, airline_name, CAST(flights AS BIGINT) AS flights FROM per)
WHERE rank <= 10
