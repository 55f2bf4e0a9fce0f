SELECT src_partition, src_offset, timezone('UTC', ingest_time) AS ingest_time, value, status
FROM keyed_checked
WHERE status <> 'ok'
