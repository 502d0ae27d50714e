SELECT year, month, cancellation_reason, CAST(count(*) AS BIGINT) AS cancellations,
       count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS share
FROM loaded WHERE cancelled = 1 GROUP BY year, month, cancellation_reason
