-- Runnable noise series: sample mean and deviation against the configuration, four standard errors.
WITH parsed AS (
  SELECT series_id, generator, options,
         list_transform(string_split(options, ','), lambda p: string_split(p, '=')) AS pieces
  FROM series
),
checked AS (
  SELECT *,
    CASE WHEN generator IS NULL OR generator NOT IN ('gaussian_noise', 'gaussian_process') THEN 'unknown_generator'
         WHEN options IS NULL THEN 'bad_options'
         WHEN NOT list_bool_and(list_transform(pieces, lambda kv:
                len(kv) = 2
                AND list_contains(CASE WHEN generator = 'gaussian_noise' THEN ['mean', 'std']
                                       ELSE ['mean', 'std', 'start'] END, kv[1])
                AND regexp_full_match(kv[2], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')))
           THEN 'bad_options'
    END AS reason
  FROM parsed
),
registry AS (
  SELECT series_id, generator, reason IS NULL AS runnable, reason,
         CASE WHEN reason IS NULL THEN coalesce(trim(list_filter(pieces, lambda kv: kv[1] = 'mean')[-1][2])::DOUBLE, 0.0) END AS mean,
         CASE WHEN reason IS NULL THEN coalesce(trim(list_filter(pieces, lambda kv: kv[1] = 'std')[-1][2])::DOUBLE, 1.0) END AS std,
         CASE WHEN reason IS NULL AND generator = 'gaussian_process'
              THEN coalesce(trim(list_filter(pieces, lambda kv: kv[1] = 'start')[-1][2])::DOUBLE, 0.0) END AS start
  FROM checked
),
valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
),
stats AS (
  SELECT id, count(*) AS n, avg(reading) AS mean, stddev_samp(reading) AS std
  FROM valid WHERE isfinite(reading) GROUP BY id HAVING count(*) >= 2
)
SELECT s.id, s.n, s.mean, s.std,
       abs(s.mean - r.mean) <= 4 * r.std / sqrt(s.n) AS mean_ok,
       abs(s.std - r.std) <= 4 * r.std / sqrt(2 * (s.n - 1)) AS std_ok
FROM stats s JOIN registry r ON s.id = r.series_id
WHERE r.runnable AND r.generator = 'gaussian_noise' AND r.series_id BETWEEN -2147483648 AND 2147483647
