-- The keyed message table from the writes that arrived by 2026-03-15 00:00:00 UTC.
SELECT row_key, arg_max(message, (src_partition, src_offset)) AS message
FROM keyed_checked
WHERE status = 'ok' AND timezone('UTC', ingest_time) <= TIMESTAMP '2026-03-15 00:00:00'
GROUP BY row_key
