, f AS (
  SELECT l.record_id, d.date_id, dep.airport_id AS airport_dep_id, arr.airport_id AS airport_arr_id, al.airline_id
  FROM loaded l
  LEFT JOIN dim_date d ON d.year = l.year AND d.month = l.month AND d.day = l.day
  LEFT JOIN dim_airlines al ON al.iata_code = l.airline_code
  LEFT JOIN dim_airports dep ON dep.iata_code = l.origin_airport
  LEFT JOIN dim_airports arr ON arr.iata_code = l.destination_airport
)
SELECT 'date_id' AS fk_column, CAST(date_id AS BIGINT) AS id_value, CAST(count(*) AS BIGINT) AS fact_rows
FROM f WHERE date_id IS NULL OR date_id NOT IN (SELECT date_id FROM dim_date) GROUP BY date_id
UNION ALL
SELECT 'airport_dep_id', airport_dep_id, count(*) FROM f
WHERE airport_dep_id IS NULL OR airport_dep_id NOT IN (SELECT airport_id FROM dim_airports) GROUP BY airport_dep_id
UNION ALL
SELECT 'airport_arr_id', airport_arr_id, count(*) FROM f
WHERE airport_arr_id IS NULL OR airport_arr_id NOT IN (SELECT airport_id FROM dim_airports) GROUP BY airport_arr_id
UNION ALL
SELECT 'airline_id', airline_id, count(*) FROM f
WHERE airline_id IS NULL OR airline_id NOT IN (SELECT airline_id FROM dim_airlines) GROUP BY airline_id
