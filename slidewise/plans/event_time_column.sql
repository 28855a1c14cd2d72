-- Conformed readings with the instant "timestamp" milliseconds after the epoch.
WITH valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT seq, id, reading, "timestamp", make_timestamp("timestamp" * 1000) AS event_time FROM valid
