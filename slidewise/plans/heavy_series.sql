-- The ten series with the most readings.
WITH valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
),
counts AS (SELECT id, count(*) AS readings FROM valid GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY readings DESC, id) AS INTEGER) AS rank, id, readings,
       readings / (SELECT count(*) FROM valid) AS share
FROM counts ORDER BY readings DESC, id LIMIT 10
