, k AS (
  SELECT 'airline' AS table_name, 'iata_code' AS key_columns, iata_code AS key_value, count(*) AS occurrences
  FROM carriers WHERE iata_code IS NOT NULL GROUP BY iata_code
  UNION ALL SELECT 'airport', 'iata_code', iata_code, count(*) FROM airfields WHERE iata_code IS NOT NULL GROUP BY iata_code
  UNION ALL SELECT 'dim_date', 'date_id', CAST(date_id AS VARCHAR), count(*) FROM dim_date GROUP BY date_id
  UNION ALL SELECT 'dim_date', 'year,month,day', concat_ws('|', year, month, day), count(*) FROM dim_date GROUP BY year, month, day
  UNION ALL SELECT 'dim_airlines', 'airline_id', CAST(airline_id AS VARCHAR), count(*) FROM dim_airlines GROUP BY airline_id
  UNION ALL SELECT 'dim_airlines', 'iata_code', iata_code, count(*) FROM dim_airlines GROUP BY iata_code
  UNION ALL SELECT 'dim_airports', 'airport_id', CAST(airport_id AS VARCHAR), count(*) FROM dim_airports GROUP BY airport_id
  UNION ALL SELECT 'dim_airports', 'iata_code', iata_code, count(*) FROM dim_airports GROUP BY iata_code
  UNION ALL SELECT 'fact_flights', 'flight_id', CAST(flight_id AS VARCHAR), count(*) FROM fact GROUP BY flight_id
)
SELECT table_name, key_columns, key_value, CAST(occurrences AS BIGINT) AS occurrences FROM k WHERE occurrences > 1
