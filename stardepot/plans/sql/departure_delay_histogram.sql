, banded AS (
  SELECT airline_code,
         CASE WHEN departure_delay >= 180 THEN '180+' WHEN departure_delay >= 60 THEN '60-179'
              WHEN departure_delay >= 15 THEN '15-59' WHEN departure_delay >= 0 THEN '0-14' ELSE 'early' END AS band,
         CASE WHEN departure_delay >= 180 THEN 5 WHEN departure_delay >= 60 THEN 4
              WHEN departure_delay >= 15 THEN 3 WHEN departure_delay >= 0 THEN 2 ELSE 1 END AS band_order
  FROM loaded WHERE departure_delay IS NOT NULL
)
SELECT airline_code, band, CAST(band_order AS INTEGER) AS band_order, CAST(count(*) AS BIGINT) AS departures,
       count(*) / sum(count(*)) OVER (PARTITION BY airline_code) AS share
FROM banded GROUP BY airline_code, band, band_order
