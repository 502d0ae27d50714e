, firsts AS (
  SELECT *, min(record_id) OVER (PARTITION BY year, month, day, airline_code, flight_number, origin_airport, destination_airport) AS first_id FROM conformed
), cells AS (
  SELECT CAST(CAST(received_at AS TIMESTAMP) AS DATE) AS landing_day, unnest([
    {'n': 'unknown_code', 'm': airline_code NOT IN (SELECT iata_code FROM carriers) OR origin_airport NOT IN (SELECT iata_code FROM airfields)
       OR destination_airport NOT IN (SELECT iata_code FROM airfields)},
    {'n': 'missing_delay', 'm': cancelled = 0 AND departure_delay IS NULL},
    {'n': 'resent', 'm': record_id > first_id}]) AS c FROM firsts
), daily AS (SELECT landing_day, c.n AS check_name, count(*) AS records, count(*) FILTER (c.m) AS marked FROM cells GROUP BY ALL)
, shares AS (
  SELECT a.*, a.marked / a.records AS share,
         (SELECT sum(b.marked) / sum(b.records) FROM daily b WHERE b.check_name = a.check_name AND b.landing_day BETWEEN a.landing_day - 28 AND a.landing_day - 1) AS usual_share
  FROM daily a
)
SELECT *, coalesce(share > usual_share + 0.05, false) AS alert FROM shares
