-- Configured parameters beside estimates: noise moments, or a walk's first value and step moments.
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
ordered AS (
  SELECT id, reading, "timestamp", seq,
         reading - lag(reading) OVER (PARTITION BY id ORDER BY "timestamp", seq) AS diff
  FROM valid WHERE isfinite(reading)
),
feats AS (
  SELECT id, count(*) AS n, avg(reading) AS mean, stddev_samp(reading) AS std, avg(diff) AS diff_mean,
         stddev_samp(diff) AS diff_std, arg_min(reading, ("timestamp", seq)) AS first
  FROM ordered GROUP BY id HAVING count(*) >= 3
)
SELECT f.id, r.generator, r.mean AS cfg_mean, r.std AS cfg_std, r.start AS cfg_start,
       CASE WHEN r.generator = 'gaussian_process' THEN f.diff_mean ELSE f.mean END AS est_mean,
       CASE WHEN r.generator = 'gaussian_process' THEN f.diff_std ELSE f.std END AS est_std,
       CASE WHEN r.generator = 'gaussian_process' THEN f.first END AS est_start
FROM feats f JOIN registry r ON f.id = r.series_id
WHERE r.runnable AND r.series_id BETWEEN -2147483648 AND 2147483647
