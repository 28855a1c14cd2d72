-- Undecodable records per topic, partition and first fault; redeliveries once.
WITH raw AS (
  SELECT *, octet_length(value) AS len, hex(value) AS hx FROM messages
),
bytes AS (
  SELECT *, list_transform(generate_series(0, coalesce(len, 0) - 1),
                           lambda i: ('0x' || substr(hx, 2 * i + 1, 2))::INTEGER) AS b
  FROM raw
),
idpos AS (
  SELECT *, coalesce(list_position(list_transform(b[1:5], lambda x: x < 128), true), 0) AS idlen FROM bytes
),
idval AS (
  SELECT *, CASE WHEN idlen > 0 THEN list_sum(list_transform(generate_series(1, idlen),
              lambda i: ((b[i] & 127)::HUGEINT) << (7 * (i - 1)))) END AS idu
  FROM idpos
),
tspos AS (
  SELECT *, CASE WHEN idlen > 0 AND len - idlen >= 8
            THEN coalesce(list_position(list_transform(b[idlen + 9:idlen + 18], lambda x: x < 128), true), 0) END AS tslen
  FROM idval
),
classified AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null'
         WHEN len = 0 THEN 'empty'
         WHEN idlen = 0 AND len < 5 THEN 'short'
         WHEN idlen = 0 THEN 'id_range'
         WHEN (CASE WHEN idu % 2 = 0 THEN idu // 2 ELSE -(idu // 2) - 1 END) NOT BETWEEN -2147483648 AND 2147483647 THEN 'id_range'
         WHEN len - idlen < 8 THEN 'short'
         WHEN tslen = 0 AND len - idlen - 8 < 10 THEN 'short'
         WHEN tslen = 0 THEN 'bad_varint'
         WHEN idlen + 8 + tslen <> len THEN 'trailing'
    END AS kind
  FROM tspos
),
decoded AS (
  SELECT *, kind IS NULL AS ok,
    CASE WHEN kind IS NULL THEN CAST(CASE WHEN idu % 2 = 0 THEN idu // 2 ELSE -(idu // 2) - 1 END AS INTEGER) END AS did,
    CASE WHEN kind IS NULL THEN list_sum(list_transform(generate_series(0, 7),
              lambda j: (b[idlen + 1 + j]::HUGEINT) << (8 * j))) END AS bits,
    CASE WHEN kind IS NULL THEN list_sum(list_transform(generate_series(1, tslen),
              lambda i: ((b[idlen + 8 + i] & 127)::HUGEINT) << (7 * (i - 1)))) % 18446744073709551616 END AS tsu
  FROM classified
),
decoded_values AS (
  SELECT *,
    CASE WHEN ok THEN
      (CASE WHEN (bits >> 52) % 2048 = 2047 THEN
              CASE WHEN bits % 4503599627370496 = 0 THEN 'Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END
            WHEN (bits >> 52) % 2048 = 0 THEN (bits % 4503599627370496)::DOUBLE * pow(2.0, -1074)
            ELSE (4503599627370496 + bits % 4503599627370496)::DOUBLE * pow(2.0, ((bits >> 52) % 2048)::INTEGER - 1075)
       END) * (CASE WHEN bits >> 63 = 1 THEN -1.0 ELSE 1.0 END) END AS dreading,
    CASE WHEN ok THEN CAST(CASE WHEN tsu % 2 = 0 THEN tsu // 2 ELSE -(tsu // 2) - 1 END AS BIGINT) END AS dts
  FROM decoded
),
once AS (SELECT DISTINCT topic, "partition", "offset", kind FROM decoded_values)
SELECT topic, "partition", kind, count(*) AS records FROM once WHERE kind IS NOT NULL GROUP BY ALL
