SELECT src_partition, src_offset, timezone('UTC', ingest_time) AS ingest_time, value, status
FROM resolver_checked
WHERE status <> 'ok'
