-- Seven fileInfo cells per event row; the epoch as eight big-endian bytes.
WITH events AS (
    SELECT row_key,
           arg_max(day, (src_partition, src_offset)) AS date,
           arg_max(hour_minute, (src_partition, src_offset)) AS hour,
           arg_max(epoch_seconds, (src_partition, src_offset)) AS ts,
           arg_max(client_ip, (src_partition, src_offset)) AS client_ip,
           arg_max(query_name, (src_partition, src_offset)) AS request_address,
           arg_max(ip_version, (src_partition, src_offset)) AS ip_version,
           arg_max(message, (src_partition, src_offset)) AS message
    FROM wrapped_events
    GROUP BY row_key
), cells AS (
    SELECT row_key, 'date' AS qualifier, encode(date) AS cell FROM events
    UNION ALL SELECT row_key, 'hour', encode(hour) FROM events
    UNION ALL SELECT row_key, 'timestamp', unhex(printf('%016x', ts)) FROM events
    UNION ALL SELECT row_key, 'clientIp', encode(client_ip) FROM events
    UNION ALL SELECT row_key, 'requestAddress', encode(request_address) FROM events
    UNION ALL SELECT row_key, 'ipVersion', encode(ip_version) FROM events
    UNION ALL SELECT row_key, 'message', encode(message) FROM events
)
SELECT encode(row_key) AS "row", qualifier, 'fileInfo' AS family, cell FROM cells
