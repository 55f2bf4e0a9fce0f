-- Writes that changed their key's message, numbered per key in topic order.
WITH writes AS (
    SELECT src_partition, src_offset, ingest_time, row_key, message,
           lag(message) OVER (PARTITION BY row_key ORDER BY src_partition, src_offset) AS prev_message
    FROM keyed_checked
    WHERE status = 'ok'
), changes AS (
    SELECT *,
           row_number() OVER (PARTITION BY row_key ORDER BY src_partition, src_offset) AS version,
           count(*) OVER (PARTITION BY row_key) AS n_versions
    FROM writes
    WHERE prev_message IS NULL OR prev_message <> message
)
SELECT row_key, CAST(version AS INTEGER) AS version, src_partition, src_offset,
       timezone('UTC', ingest_time) AS ingest_time, message, version = n_versions AS is_current
FROM changes
