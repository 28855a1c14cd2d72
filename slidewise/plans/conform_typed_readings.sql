-- One typed row per arrival whose three fields are present.
WITH valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT seq, id, reading, "timestamp" FROM valid
