-- Conformed readings with their UTC date and hour.
WITH valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT seq, id, reading, "timestamp", strftime(make_timestamp("timestamp" * 1000), '%Y-%m-%d') AS dt,
       CAST(hour(make_timestamp("timestamp" * 1000)) AS INTEGER) AS hour
FROM valid
