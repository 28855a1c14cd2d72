-- Per-series data-quality counts of the landed readings.
WITH arrivals AS (
  SELECT seq, count(*) AS rows, any_value(id) AS id, any_value(reading) AS reading, any_value("timestamp") AS ts
  FROM readings GROUP BY seq
),
resent AS (
  SELECT id, sum(c - 1) AS resent FROM (
    SELECT id, ts, reading, count(*) AS c FROM arrivals
    WHERE id IS NOT NULL AND reading IS NOT NULL AND ts IS NOT NULL GROUP BY id, ts, reading
  ) GROUP BY id
)
SELECT a.id, sum(rows) AS rows, count(*) AS arrivals, sum(rows) - count(*) AS copies,
       count(*) FILTER (WHERE reading IS NULL) AS null_reading,
       count(*) FILTER (WHERE ts IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE isnan(reading)) AS nan_reading,
       coalesce(any_value(r.resent), 0) AS resent,
       coalesce(bool_or(a.id IN (SELECT series_id FROM series WHERE series_id IS NOT NULL)), false) AS registered
FROM arrivals a LEFT JOIN resent r ON a.id = r.id
GROUP BY a.id
