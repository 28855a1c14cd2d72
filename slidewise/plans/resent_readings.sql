-- Readings present under two or more seq with equal id, timestamp and value.
WITH valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT id, "timestamp", reading, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM valid GROUP BY id, "timestamp", reading HAVING count(*) >= 2
