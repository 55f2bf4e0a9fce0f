SELECT src_partition, src_offset, epoch_seconds, client_ip, query_name, record_type
FROM lookup_events AS q
WHERE side = 'query'
  AND NOT EXISTS (
    SELECT 1
    FROM lookup_events AS r
    WHERE r.side = 'reply'
      AND r.client_ip = q.client_ip
      AND r.record_type = q.record_type
      AND translate(r.query_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        = translate(q.query_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      AND r.epoch_seconds BETWEEN q.epoch_seconds AND q.epoch_seconds + 5
  )
