, clocks AS (
  SELECT c.record_id, c.cancelled, c.departure_delay, c.arrival_delay, c.scheduled_time, CAST(make_date(c.year, c.month, c.day) AS TIMESTAMP) AS midnight,
         CASE WHEN c.scheduled_departure BETWEEN 0 AND 2400 AND c.scheduled_departure % 100 < 60 THEN c.scheduled_departure // 100 * 60 + c.scheduled_departure % 100 END AS dep,
         CASE WHEN c.scheduled_arrival BETWEEN 0 AND 2400 AND c.scheduled_arrival % 100 < 60 THEN c.scheduled_arrival // 100 * 60 + c.scheduled_arrival % 100 END AS arr
  FROM (SELECT DISTINCT * FROM conformed) c SEMI JOIN loaded l ON l.record_id = c.record_id
), days AS (
  SELECT record_id, arr + 1440 * d AS arrival, row_number() OVER (PARTITION BY record_id ORDER BY abs(arr + 1440 * d - dep - scheduled_time), d) AS place
  FROM clocks, range(-2, 5) t(d) WHERE arr + dep + scheduled_time IS NOT NULL
), placed AS (SELECT c.*, arrival FROM clocks c LEFT JOIN days d ON d.record_id = c.record_id AND place = 1)
SELECT record_id, midnight + to_minutes(CAST(dep AS BIGINT)) AS scheduled_departure_at, midnight + to_minutes(CAST(arrival AS BIGINT)) AS scheduled_arrival_at,
       CASE WHEN cancelled <> 1 THEN midnight + to_seconds(60 * (dep + departure_delay)) END AS departed_at,
       CASE WHEN cancelled <> 1 THEN midnight + to_seconds(60 * (arrival + arrival_delay)) END AS arrived_at
FROM placed
