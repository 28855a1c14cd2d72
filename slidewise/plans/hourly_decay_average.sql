-- 3 h windows sliding by 1 h: arithmetic mean and designed decay average.
WITH valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
),
assigned AS (
  SELECT seq, reading, "timestamp",
         ("timestamp" - (("timestamp" % 3600000) + 3600000) % 3600000) - k * 3600000 AS ws
  FROM valid, range(3) AS g(k)
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY "timestamp", seq) - 1 AS pos,
         count(*) OVER (PARTITION BY ws) AS n
  FROM assigned
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10800000) * 1000) AS window_end,
       count(*) AS n_readings, avg(reading) AS mean,
       sum(reading * exp(-pos / n)) / sum(exp(-pos / n)) AS decay
FROM placed GROUP BY ws
