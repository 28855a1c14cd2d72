-- Box-Muller over the MD5 digest of 'seed:id:seq' (seed 42), scaled to mean 25.98 and std 8.0.
WITH valid AS (
  SELECT DISTINCT seq, id, reading, "timestamp" FROM readings
  WHERE id IS NOT NULL AND reading IS NOT NULL AND "timestamp" IS NOT NULL
),
digests AS (SELECT seq, id, md5('42:' || id || ':' || seq) AS h FROM valid)
SELECT seq, id,
       25.98 + 8.0 * sqrt(-2 * ln((('0x' || substr(h, 1, 8))::UBIGINT + 0.5) / 4294967296))
                   * cos(2 * pi() * (('0x' || substr(h, 9, 8))::UBIGINT + 0.5) / 4294967296) AS noise
FROM digests
