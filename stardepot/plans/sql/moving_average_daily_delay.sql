, d AS (SELECT make_date(year, month, day) AS flight_date, sum(departure_delay) AS s, count(departure_delay) AS n
        FROM loaded GROUP BY year, month, day)
SELECT a.flight_date, any_value(a.s) / NULLIF(any_value(a.n), 0) AS daily_avg, sum(b.s) / NULLIF(sum(b.n), 0) AS avg_7d
FROM d a JOIN d b ON b.flight_date BETWEEN a.flight_date - INTERVAL 6 DAY AND a.flight_date
GROUP BY a.flight_date
