-- Per series: readings left out of at least one window by the late-data rule.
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
per_reading AS (
  SELECT seq, any_value(id) AS id,
         count(*) FILTER (WHERE prior_max IS NOT NULL AND ws + 3000 <= prior_max - 1000) AS dropped
  FROM assigned GROUP BY seq
)
SELECT id, count(*) AS readings, count(*) FILTER (WHERE dropped > 0) AS late_readings,
       sum(dropped)::BIGINT AS dropped_windows, count(*) FILTER (WHERE dropped > 0) / count(*) AS late_share
FROM per_reading GROUP BY id
