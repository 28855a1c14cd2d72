-- Per UTC hour: non-empty 3 s windows starting in it, their share of 3,600, and (reading, window) placements.
WITH valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
),
placed AS (
  SELECT ("timestamp" - (("timestamp" % 1000) + 1000) % 1000) - k * 1000 AS ws FROM valid, range(3) AS g(k)
),
windows AS (SELECT ws, count(*) AS n FROM placed GROUP BY ws)
SELECT make_timestamp((ws - ((ws % 3600000) + 3600000) % 3600000) * 1000) AS hour_start, count(*) AS windows,
       count(*) / 3600.0 AS coverage, sum(n) AS readings
FROM windows GROUP BY 1
