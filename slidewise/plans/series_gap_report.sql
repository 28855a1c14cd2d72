-- Silences over 10 s between consecutive readings of a series in (timestamp, seq) order.
WITH valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
),
gaps AS (
  SELECT id, "timestamp" - lag("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", seq) AS gap FROM valid
)
SELECT id, count(*) AS readings, count(*) FILTER (WHERE gap > 10000) AS gaps,
       max(gap) FILTER (WHERE gap > 10000) AS longest_gap_ms,
       coalesce(sum(gap) FILTER (WHERE gap > 10000), 0)::BIGINT AS silent_ms
FROM gaps GROUP BY id HAVING count(*) FILTER (WHERE gap > 10000) > 0
