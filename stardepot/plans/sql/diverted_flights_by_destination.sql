SELECT destination_airport, CAST(count(*) AS BIGINT) AS flights, CAST(count_if(diverted = 1) AS BIGINT) AS diverted,
       count_if(diverted = 1) / count(*) AS diversion_rate
FROM loaded GROUP BY destination_airport HAVING count_if(diverted = 1) > 0
