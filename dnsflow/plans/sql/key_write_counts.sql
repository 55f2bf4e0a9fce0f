SELECT row_key,
       CAST(count(*) AS BIGINT) AS n_writes,
       CAST(count(DISTINCT message) AS BIGINT) AS n_messages,
       max(timezone('UTC', ingest_time)) AS last_ingest_time
FROM keyed_checked
WHERE status = 'ok'
GROUP BY row_key
