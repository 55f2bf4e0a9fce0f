SELECT epoch_text || '_' || client_ip || '_' || query_name || '_' || day || '_' || hour_minute AS row_key,
       arg_max(day, (src_partition, src_offset)) AS date,
       arg_max(hour_minute, (src_partition, src_offset)) AS hour,
       arg_max(epoch_seconds, (src_partition, src_offset)) AS millisecond,
       arg_max(client_ip, (src_partition, src_offset)) AS clientIp,
       arg_max(query_name, (src_partition, src_offset)) AS requestAddress,
       arg_max(ip_version, (src_partition, src_offset)) AS ipVersion,
       arg_max(message, (src_partition, src_offset)) AS message
FROM line_events
WHERE source = 'resolver_lines'
GROUP BY 1
