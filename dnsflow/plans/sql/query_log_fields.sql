SELECT src_partition, src_offset, epoch_text, level, t[4] AS client_ip, query_name,
       t[6] AS record_type, value AS message
FROM resolver_checked
WHERE len(t) >= 6
