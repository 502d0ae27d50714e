, roles AS (
  SELECT 'airline' AS role, airline_code AS code, year, month FROM marked WHERE bad_airline
  UNION ALL SELECT 'origin', origin_airport, year, month FROM marked WHERE bad_origin
  UNION ALL SELECT 'destination', destination_airport, year, month FROM marked WHERE bad_destination
)
SELECT role, code, CAST(count(*) AS BIGINT) AS records,
       CAST(min({'y': year, 'm': month}).y AS INTEGER) AS first_year,
       CAST(min({'y': year, 'm': month}).m AS INTEGER) AS first_month
FROM roles GROUP BY role, code
