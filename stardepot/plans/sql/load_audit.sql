, n AS (
  SELECT (SELECT count(*) FROM conformed) AS source_rows,
         (SELECT count(*) FROM ranked WHERE key_rank > 1) AS duplicates,
         (SELECT count(*) FROM marked WHERE bad_airline OR bad_origin OR bad_destination) AS invalid,
         (SELECT count(*) FROM loaded) AS loaded
)
SELECT CAST(source_rows AS BIGINT) AS source_rows, CAST(duplicates AS BIGINT) AS duplicates,
       CAST(invalid AS BIGINT) AS invalid, CAST(loaded AS BIGINT) AS loaded,
       round_even(CAST(invalid AS DOUBLE) / source_rows * 100.0 * 100.0, 0) / 100.0 AS invalid_pct
FROM n
