-- Replay of the late-data rule: per window, kept and late readings and the mean of the kept ones.
WITH valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
),
prior AS (
  SELECT *, max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM valid
),
assigned AS (
  SELECT p.*, ("timestamp" - (("timestamp" % 1000) + 1000) % 1000) - k * 1000 AS ws FROM prior p, range(3) AS g(k)
),
flagged AS (
  SELECT *, (prior_max IS NULL OR ws + 3000 > prior_max - 1000) AS kept FROM assigned
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end,
       count(*) FILTER (WHERE kept) AS n_readings, count(*) FILTER (WHERE NOT kept) AS n_late,
       avg(reading) FILTER (WHERE kept) AS weighted_avg
FROM flagged GROUP BY ws
