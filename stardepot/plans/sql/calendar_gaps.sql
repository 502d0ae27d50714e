, present AS (SELECT DISTINCT make_date(year, month, day) AS d FROM conformed),
span AS (SELECT min(d) AS lo, max(d) AS hi FROM present),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS gap_date FROM span)
SELECT gap_date FROM days WHERE gap_date NOT IN (SELECT d FROM present)
