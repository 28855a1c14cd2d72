-- Successive differences of each series' finite readings in (timestamp, seq) order.
WITH valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
),
ordered AS (
  SELECT id, seq, reading,
         lag(seq) OVER (PARTITION BY id ORDER BY "timestamp", seq) AS prev_seq,
         lag(reading) OVER (PARTITION BY id ORDER BY "timestamp", seq) AS prev_reading
  FROM valid WHERE isfinite(reading)
)
SELECT id, seq, prev_seq, reading - prev_reading AS step FROM ordered WHERE prev_seq IS NOT NULL
