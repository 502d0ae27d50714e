, per AS (
  SELECT year, month, origin_airport, count(*) AS departures, count_if(departure_delay < 15) AS on_time
  FROM loaded WHERE cancelled = 0 AND departure_delay IS NOT NULL GROUP BY ALL
)
SELECT year, month, origin_airport, CAST(departures AS BIGINT) AS departures, CAST(on_time AS BIGINT) AS on_time,
       on_time / departures AS on_time_share,
       CAST(rank() OVER (PARTITION BY year, month ORDER BY on_time / departures DESC) AS INTEGER) AS rank
FROM per
