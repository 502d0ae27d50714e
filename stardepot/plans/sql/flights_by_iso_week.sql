SELECT CAST(isoyear(make_date(year, month, day)) AS INTEGER) AS iso_year,
       CAST(weekofyear(make_date(year, month, day)) AS INTEGER) AS week,
       min(make_date(year, month, day)) AS first_date, max(make_date(year, month, day)) AS last_date,
       CAST(count(*) AS BIGINT) AS flights, avg(departure_delay) AS avg_departure_delay,
       avg(arrival_delay) AS avg_arrival_delay, CAST(sum(cancelled) AS BIGINT) AS cancelled,
       sum(cancelled) / count(*) AS cancellation_rate
FROM loaded GROUP BY ALL
