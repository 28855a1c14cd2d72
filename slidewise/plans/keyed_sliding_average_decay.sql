-- Per-series designed decay average: sort by (timestamp, seq), w_i = exp(-i / n).
WITH valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
),
assigned AS (
  SELECT id, seq, reading, "timestamp", ("timestamp" - (("timestamp" % 1000) + 1000) % 1000) - k * 1000 AS ws
  FROM valid, range(3) AS g(k)
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY id, ws ORDER BY "timestamp", seq) - 1 AS pos,
         count(*) OVER (PARTITION BY id, ws) AS n
  FROM assigned
)
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end,
       count(*) AS n_readings,
       sum(reading * exp(-pos / n)) / sum(exp(-pos / n)) AS weighted_avg
FROM placed GROUP BY id, ws
