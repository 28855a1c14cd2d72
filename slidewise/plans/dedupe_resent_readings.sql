-- The first arrival of each (id, timestamp, reading).
WITH valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT min(seq) AS seq, id, reading, "timestamp" FROM valid GROUP BY id, "timestamp", reading
