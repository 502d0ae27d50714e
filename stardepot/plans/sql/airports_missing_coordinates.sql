SELECT CAST(count(*) AS BIGINT) AS airports,
       CAST(count_if(latitude IS NULL OR isnan(latitude)) AS BIGINT) AS missing_latitude,
       CAST(count_if(latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)) AS BIGINT) AS missing_any
FROM airfields
