-- Per-series walk in seq order: -1.8 plus the sum of earlier steps 0.0 + 8.0 z.
WITH valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
),
digests AS (SELECT seq, id, md5('42:' || id || ':' || seq) AS h FROM valid),
steps AS (
  SELECT seq, id,
         0.0 + 8.0 * sqrt(-2 * ln((('0x' || substr(h, 1, 8))::UBIGINT + 0.5) / 4294967296))
                   * cos(2 * pi() * (('0x' || substr(h, 9, 8))::UBIGINT + 0.5) / 4294967296) AS step
  FROM digests
)
SELECT seq, id,
       -1.8 + coalesce(sum(step) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         AS walk
FROM steps
