-- Readings left out of at least one of their windows by the late-data rule.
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
SELECT seq, any_value(id) AS id, any_value("timestamp") AS "timestamp", any_value(prior_max) AS prior_max,
       CAST(count(*) FILTER (WHERE NOT kept) AS INTEGER) AS windows_dropped
FROM flagged GROUP BY seq HAVING count(*) FILTER (WHERE NOT kept) > 0
