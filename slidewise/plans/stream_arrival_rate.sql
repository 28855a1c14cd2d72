-- Distinct records and payload bytes per topic and second of broker time.
WITH once AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages)
SELECT topic, time_bucket(INTERVAL 1 SECOND, "timestamp")::TIMESTAMP AS window_start, count(*) AS records,
       sum(coalesce(octet_length(value), 0)) AS bytes
FROM once GROUP BY ALL
