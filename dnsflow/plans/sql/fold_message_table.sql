WITH writes AS (
    SELECT strftime(timezone('UTC', ingest_time), '%Y-%m-%d') AS arrival_day,
           octet_length(encode(row_key)) + octet_length(encode(message)) AS size,
           row_number() OVER (PARTITION BY row_key ORDER BY src_partition DESC, src_offset DESC) = 1 AS current
    FROM keyed_checked
    WHERE status = 'ok'
)
SELECT arrival_day, count(*) AS n_writes, count(*) FILTER (current) AS n_current,
       CAST(coalesce(sum(size) FILTER (NOT current), 0) AS BIGINT) AS freed_bytes
FROM writes
GROUP BY arrival_day
