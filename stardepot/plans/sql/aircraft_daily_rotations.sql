, legs AS (SELECT * FROM loaded WHERE cancelled = 0 AND tail_number IS NOT NULL)
SELECT tail_number, make_date(year, month, day) AS flight_date, CAST(count(*) AS BIGINT) AS legs,
       CAST(length(list_distinct(flatten(list([origin_airport, destination_airport])))) AS BIGINT) AS airports,
       min(scheduled_departure) AS first_departure, CAST(count(DISTINCT airline_code) AS BIGINT) AS carriers
FROM legs GROUP BY tail_number, year, month, day
