WITH arrivals AS (
    SELECT *, epoch_us(ingest_utc) // 1000000 AS batch_id,
           row_number() OVER (PARTITION BY row_key, epoch_us(ingest_utc) // 1000000
                              ORDER BY src_partition DESC, src_offset DESC) AS place
    FROM wrapped_events
),
stored AS (
    SELECT row_key, batch_id, src_partition, src_offset, ip_version, message,
           lag(src_partition) OVER w AS replaced_src_partition,
           lag(src_offset) OVER w AS replaced_src_offset,
           lag(ip_version) OVER w AS replaced_ip_version,
           lag(message) OVER w AS replaced_message
    FROM arrivals
    WHERE place = 1
    WINDOW w AS (PARTITION BY row_key ORDER BY batch_id)
)
SELECT * FROM stored WHERE message <> replaced_message
