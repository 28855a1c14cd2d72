-- Each (window, reading) pair with its 0-based position by (timestamp, seq) and the window's count.
WITH valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
),
assigned AS (
  SELECT seq, "timestamp", ("timestamp" - (("timestamp" % 1000) + 1000) % 1000) - k * 1000 AS ws
  FROM valid, range(3) AS g(k)
)
SELECT make_timestamp(ws * 1000) AS window_start, seq,
       row_number() OVER (PARTITION BY ws ORDER BY "timestamp", seq) - 1 AS position,
       count(*) OVER (PARTITION BY ws) AS window_count
FROM assigned
