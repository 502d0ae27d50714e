, versions AS (
    SELECT DISTINCT CAST(date_trunc('quarter', received_at) + INTERVAL 3 MONTH AS DATE) AS version_end FROM flight_records
), first_landed AS (
    SELECT min(received_at) AS landed
    FROM flight_records
    WHERE airline_code IN (SELECT iata_code FROM carriers)
      AND origin_airport IN (SELECT iata_code FROM airfields)
      AND destination_airport IN (SELECT iata_code FROM airfields)
    GROUP BY year, month, day, airline_code, flight_number, origin_airport, destination_airport
)
SELECT version_end, count(landed) AS fact_rows,
       date_diff('day', version_end, (SELECT max(version_end) FROM versions)) <= 365 AS kept
FROM versions LEFT JOIN first_landed ON landed < version_end
GROUP BY version_end
