-- Per-series means at 3 s / 1 s, 1 min / 10 s and 1 h / 15 min.
WITH valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
),
resolutions AS (
  SELECT * FROM (VALUES ('3s', 3000, 1000), ('1m', 60000, 10000), ('1h', 3600000, 900000)) AS r(resolution, size, slide)
),
placed AS (
  SELECT r.resolution, r.size, v.id, v.reading,
         (v."timestamp" - ((v."timestamp" % r.slide) + r.slide) % r.slide) - k * r.slide AS ws
  FROM valid v, resolutions r, range(60) AS g(k)
  WHERE k < r.size // r.slide
)
SELECT resolution, id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + size) * 1000) AS window_end,
       count(*) AS n_readings, avg(reading) AS mean
FROM placed GROUP BY resolution, size, id, ws
