-- Readings and distinct series per second of event time.
WITH valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT make_timestamp(("timestamp" - (("timestamp" % 1000) + 1000) % 1000) * 1000) AS second_start,
       count(*) AS readings, count(DISTINCT id) AS series
FROM valid GROUP BY 1
