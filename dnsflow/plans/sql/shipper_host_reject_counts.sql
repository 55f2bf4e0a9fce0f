SELECT host, status, CAST(count(*) AS BIGINT) AS n_records,
    timezone('UTC', min(ingest_time)) AS first_ingest_time,
    timezone('UTC', max(ingest_time)) AS last_ingest_time
FROM shipper_checked
WHERE status <> 'ok'
GROUP BY host, status
