SELECT 'fact_flights' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM loaded
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_airlines', count(*) FROM dim_airlines
UNION ALL SELECT 'dim_airports', count(*) FROM dim_airports
