-- Series with timestamps that look like epoch seconds.
WITH valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT id, count(*) FILTER (WHERE "timestamp" > 0 AND "timestamp" < 100000000000) AS suspect, count(*) AS total,
       count(*) FILTER (WHERE "timestamp" > 0 AND "timestamp" < 100000000000) / count(*) AS share
FROM valid GROUP BY id HAVING suspect > 0
