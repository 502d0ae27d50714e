, lags AS (
  SELECT year, month,
         epoch(CAST(received_at AS TIMESTAMP)) - epoch(CAST(make_date(year, month, day) AS TIMESTAMP)) AS lag
  FROM conformed
)
SELECT year, month, CAST(count(*) AS BIGINT) AS records,
       CAST(count_if(lag > 7 * 86400) AS BIGINT) AS late_records,
       count_if(lag > 7 * 86400) / count(*) AS late_share,
       CAST(floor(max(lag) / 86400) AS INTEGER) AS max_lag_days
FROM lags GROUP BY year, month
