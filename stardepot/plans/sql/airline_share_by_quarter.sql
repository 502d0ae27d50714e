SELECT year, CAST((month - 1) // 3 + 1 AS INTEGER) AS quarter, airline_code, CAST(count(*) AS BIGINT) AS flights,
       count(*) / sum(count(*)) OVER (PARTITION BY year, CAST((month - 1) // 3 + 1 AS INTEGER)) AS share
FROM loaded GROUP BY 1, 2, 3
