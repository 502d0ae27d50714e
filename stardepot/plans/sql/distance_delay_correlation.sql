SELECT CAST(count(*) AS BIGINT) AS pairs,
       CASE WHEN count(*) >= 2 AND stddev_pop(distance) > 0 AND stddev_pop(arrival_delay) > 0
            THEN covar_pop(distance, arrival_delay) / (stddev_pop(distance) * stddev_pop(arrival_delay)) END AS pearson_r
FROM loaded WHERE distance IS NOT NULL AND arrival_delay IS NOT NULL
