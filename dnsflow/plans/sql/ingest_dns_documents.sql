SELECT row_key AS rokey,
       arg_max(day, (src_partition, src_offset)) AS date,
       arg_max(hour_minute, (src_partition, src_offset)) AS hour,
       arg_max(epoch_seconds, (src_partition, src_offset)) AS timestamp,
       arg_max(client_ip, (src_partition, src_offset)) AS clientIp,
       arg_max(query_name, (src_partition, src_offset)) AS requestAddress
FROM wrapped_events
GROUP BY row_key
