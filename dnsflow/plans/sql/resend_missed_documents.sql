SELECT row_key AS rokey, day AS date, hour_minute AS hour, epoch_seconds AS timestamp,
       client_ip AS clientIp, query_name AS requestAddress
FROM wrapped_events
WHERE ingest_utc >= TIMESTAMP '2026-03-10' AND ingest_utc < TIMESTAMP '2026-03-11'
  AND (row_key, src_partition, src_offset) IN (
      SELECT (row_key, max((src_partition, src_offset))[1], max((src_partition, src_offset))[2])
      FROM wrapped_events GROUP BY row_key)
