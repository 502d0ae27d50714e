, g AS (SELECT year, month, day, day_of_week, count(*) AS records FROM conformed GROUP BY ALL),
c AS (SELECT *, CAST(isodow(try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE)) AS INTEGER) AS calendar_weekday FROM g)
SELECT year, month, day, day_of_week, calendar_weekday, CAST(records AS BIGINT) AS records
FROM c WHERE calendar_weekday IS NULL OR calendar_weekday <> day_of_week
