-- User weight w(v, i, n) = ((n - i) / n) / (1 + |v|); a zero weight sum gives null.
WITH valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
),
assigned AS (
  SELECT seq, reading, "timestamp", ("timestamp" - (("timestamp" % 1000) + 1000) % 1000) - k * 1000 AS ws
  FROM valid, range(3) AS g(k)
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY "timestamp", seq) - 1 AS pos,
         count(*) OVER (PARTITION BY ws) AS n
  FROM assigned
),
weighted AS (SELECT ws, reading, ((n - pos) / n) / (1 + abs(reading)) AS w FROM placed)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end,
       count(*) AS n_readings,
       CASE WHEN sum(w) = 0 THEN NULL ELSE sum(reading * w) / sum(w) END AS weighted_avg
FROM weighted GROUP BY ws
