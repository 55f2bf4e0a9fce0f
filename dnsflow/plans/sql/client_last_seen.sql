WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY client_ip) AS n_lines,
           row_number() OVER (PARTITION BY client_ip
                              ORDER BY epoch_seconds DESC, src_partition DESC, src_offset DESC) AS r
    FROM resolver_events
)
SELECT client_ip, n_lines, event_ts AS last_seen, query_name AS last_query_name,
       record_type AS last_record_type
FROM ranked
WHERE r = 1
