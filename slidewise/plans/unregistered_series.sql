-- Series ids that send readings but are not in the registry.
WITH valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT id, count(*) AS readings, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM valid WHERE id NOT IN (SELECT series_id FROM series WHERE series_id IS NOT NULL)
GROUP BY id
