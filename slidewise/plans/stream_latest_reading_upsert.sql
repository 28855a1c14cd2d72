-- Each series' reading with the greatest (timestamp, seq).
WITH valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT id, arg_max(seq, ("timestamp", seq)) AS seq, arg_max(reading, ("timestamp", seq)) AS reading,
       max("timestamp") AS "timestamp"
FROM valid GROUP BY id
