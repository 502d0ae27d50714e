SELECT year, month, airline_code, CAST(count(*) AS BIGINT) AS arrivals,
       CAST(count_if(arrival_delay < 15) AS BIGINT) AS on_time, count_if(arrival_delay < 15) / count(*) AS on_time_share
FROM loaded WHERE cancelled = 0 AND diverted = 0 AND arrival_delay IS NOT NULL
GROUP BY year, month, airline_code
