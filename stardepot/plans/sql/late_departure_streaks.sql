, legs AS (
  SELECT tail_number, COALESCE(departure_delay >= 15, false) AS late,
         row_number() OVER (PARTITION BY tail_number ORDER BY year, month, day, scheduled_departure NULLS FIRST, record_id) AS rn
  FROM loaded WHERE cancelled = 0 AND tail_number IS NOT NULL
),
isl AS (
  SELECT tail_number, late, rn - row_number() OVER (PARTITION BY tail_number, late ORDER BY rn) AS g FROM legs
),
runs AS (SELECT tail_number, count(*) AS len FROM isl WHERE late GROUP BY tail_number, g)
SELECT l.tail_number, CAST(count(*) AS BIGINT) AS legs, CAST(count_if(late) AS BIGINT) AS late_legs,
       CAST(COALESCE((SELECT max(len) FROM runs r WHERE r.tail_number = l.tail_number), 0) AS BIGINT) AS longest_streak
FROM legs l GROUP BY l.tail_number
