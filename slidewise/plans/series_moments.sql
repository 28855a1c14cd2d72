-- Per-series moments of finite readings.
WITH valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT id, count(*) AS n, avg(reading) AS mean, stddev_samp(reading) AS std,
       min(reading) AS min_reading, max(reading) AS max_reading
FROM valid WHERE isfinite(reading) GROUP BY id
