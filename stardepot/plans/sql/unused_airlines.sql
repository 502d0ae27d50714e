SELECT c.iata_code, c.airline_name,
       CAST((SELECT count(*) FROM conformed f WHERE f.airline_code = c.iata_code) AS BIGINT) AS raw_records
FROM carriers c WHERE c.iata_code NOT IN (SELECT airline_code FROM loaded)
