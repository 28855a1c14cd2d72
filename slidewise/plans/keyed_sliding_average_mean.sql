-- Per-series arithmetic mean per 3 s window sliding by 1 s.
WITH valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
),
placed AS (
  SELECT id, reading, ("timestamp" - (("timestamp" % 1000) + 1000) % 1000) - k * 1000 AS ws
  FROM valid, range(3) AS g(k)
)
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end,
       count(*) AS n_readings, avg(reading) AS weighted_avg
FROM placed GROUP BY id, ws
