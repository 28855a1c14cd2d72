-- Per topic partition: distinct records, deliveries, offset and broker-time ranges.
SELECT topic, "partition", count(DISTINCT "offset") AS records, count(*) AS deliveries,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp")::TIMESTAMP AS first_time, max("timestamp")::TIMESTAMP AS last_time
FROM messages GROUP BY ALL
