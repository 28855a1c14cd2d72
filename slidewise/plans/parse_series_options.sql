-- Each registry row: generator exactly one of two names, options as k=v pieces with known keys
-- and decimal values, the last repeated key winning, defaults mean 0, std 1, start 0 (walks only).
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
)
SELECT * FROM registry
