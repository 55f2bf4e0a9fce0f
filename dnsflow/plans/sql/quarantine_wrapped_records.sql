SELECT u.src_partition, u.src_offset, timezone('UTC', u.ingest_time) AS ingest_time, u.value,
       CASE WHEN u.envelope_status <> 'ok' THEN u.envelope_status ELSE c.status END AS status
FROM wrapped_unwrapped u
LEFT JOIN wrapped_checked c USING (src_partition, src_offset)
WHERE u.envelope_status <> 'ok' OR c.status <> 'ok'
