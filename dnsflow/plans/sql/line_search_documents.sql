SELECT epoch_text || '_' || client_ip || '_' || query_name || '_' || day || '_' || hour_minute AS rokey,
       arg_max(day, (src_partition, src_offset)) AS date,
       arg_max(client_ip, (src_partition, src_offset)) AS clientIp,
       arg_max(query_name, (src_partition, src_offset)) AS requestAddress
FROM line_events
WHERE source = 'resolver_lines'
GROUP BY 1
