SELECT year, month, ['January','February','March','April','May','June','July','August','September','October',
                     'November','December'][month] AS month_name, CAST(count(*) AS BIGINT) AS flights,
       CAST(sum(cancelled) AS BIGINT) AS cancelled, sum(cancelled) / count(*) AS cancellation_rate
FROM loaded GROUP BY year, month
